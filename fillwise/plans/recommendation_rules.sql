-- Recommendation rules that fire on 2024-03-15, in rule order.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), d AS (
  SELECT * FROM f WHERE CAST(time AS DATE) = DATE '2024-03-15'
), p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), s AS (
  SELECT symbol, sum(executed_qty * executed_price) AS t FROM d GROUP BY symbol
), m AS (
  SELECT count(*) AS trades,
         CAST(sum(coalesce(realized_pnl, 0)) AS DOUBLE) AS pnl,
         CAST(sum(coalesce(commission, 0)) AS DOUBLE) AS commission,
         count(*) FILTER (WHERE coalesce(realized_pnl, 0) > 0) * 100.0 / nullif(count(*), 0) AS win_rate,
         (SELECT CAST(sum(market_value) AS DOUBLE) FROM p) AS pv,
         (SELECT CAST(max(t) / nullif(sum(t), 0) AS DOUBLE) FROM s) AS top_share
  FROM d
), r AS (
  SELECT 1 AS k, 'LOW_RETURN' AS rule_code, (pnl - commission) / nullif(pv, 0) * 100 < -2 AS fire, trades FROM m
  UNION ALL SELECT 2, 'LOW_WIN_RATE', win_rate < 40, trades FROM m
  UNION ALL SELECT 3, 'OVERTRADING', trades > 1000, trades FROM m
  UNION ALL SELECT 4, 'HIGH_COMMISSION', commission > 0.3 * abs(pnl - commission), trades FROM m
  UNION ALL SELECT 5, 'CONCENTRATION', top_share > 0.5, trades FROM m
)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS seq, rule_code
FROM r WHERE trades > 0 AND coalesce(fire, false)
