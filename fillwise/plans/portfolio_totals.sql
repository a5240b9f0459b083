-- Totals of open positions revalued at the latest tick prices, per account.
WITH p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), px AS (SELECT con_id, arg_max(price, (ts, received_at, price)) AS cur FROM price_ticks WHERE price > 0 GROUP BY 1),
r AS (
  SELECT p.account_id, CAST(p.position AS DOUBLE) * px.cur AS mv, (px.cur - CAST(p.avg_cost AS DOUBLE)) * CAST(p.position AS DOUBLE) AS upnl
  FROM p JOIN px USING (con_id) WHERE p.position <> 0
)
SELECT account_id, sum(mv) AS total_value, sum(upnl) AS total_pnl,
  CASE WHEN sum(mv) > 0 THEN sum(upnl) / (sum(mv) - sum(upnl)) * 100 ELSE 0.0 END AS pnl_pct
FROM r GROUP BY account_id
