-- Open positions revalued at each contract's latest tick price.
WITH p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), px AS (
  SELECT con_id, arg_max(price, (ts, received_at, price)) AS current_price FROM price_ticks WHERE price > 0 GROUP BY 1
)
SELECT p.account_id, p.con_id, p.symbol, CAST(p.position AS DOUBLE) AS position, CAST(p.avg_cost AS DOUBLE) AS avg_cost,
       px.current_price, CAST(p.position AS DOUBLE) * px.current_price AS market_value,
       (px.current_price - CAST(p.avg_cost AS DOUBLE)) * CAST(p.position AS DOUBLE) AS unrealized_pnl,
       CASE WHEN p.avg_cost <> 0 THEN (px.current_price - CAST(p.avg_cost AS DOUBLE)) / CAST(p.avg_cost AS DOUBLE) * 100 END AS pnl_pct
FROM p JOIN px USING (con_id) WHERE p.position <> 0
