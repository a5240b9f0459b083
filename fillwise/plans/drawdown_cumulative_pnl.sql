-- Maximum drawdown of cumulative daily P&L as a fraction of its running positive peak.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), d AS (
  SELECT CAST(g.day AS DATE) AS day, coalesce(CAST(n.net AS DOUBLE), 0.0) AS x
  FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS g(day)
  LEFT JOIN (SELECT CAST(time AS DATE) AS day, sum(coalesce(realized_pnl, 0) - coalesce(commission, 0)) AS net
             FROM f GROUP BY 1) n ON n.day = CAST(g.day AS DATE)
), c AS (
  SELECT day, sum(x) OVER (ORDER BY day) AS c FROM d
), p AS (
  SELECT c, max(c) OVER (ORDER BY day) AS peak FROM c
)
SELECT greatest(0.0, coalesce(max(CASE WHEN peak > 0 THEN (peak - c) / peak ELSE 0.0 END), 0.0)) AS max_drawdown FROM p
