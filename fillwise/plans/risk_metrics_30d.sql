-- Thirty-day risk metrics of daily net P&L up to 2024-03-15 (days with fills only).
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), d AS (
  SELECT CAST(time AS DATE) AS day, CAST(sum(coalesce(realized_pnl, 0) - coalesce(commission, 0)) AS DOUBLE) AS x
  FROM f WHERE CAST(time AS DATE) BETWEEN DATE '2024-02-14' AND DATE '2024-03-15' GROUP BY 1
)
SELECT CAST(count(x) AS BIGINT) AS days, stddev_samp(x) AS volatility, avg(x) AS avg_daily,
       min(x) AS max_drawdown, max(x) AS best_day,
       CASE WHEN count(x) > 0 THEN sum(CASE WHEN x > 0 THEN 1 ELSE 0 END) * 100.0 / count(x) ELSE 0.0 END AS win_rate,
       CASE WHEN stddev_samp(x) > 0 THEN avg(x) / stddev_samp(x) * sqrt(252) ELSE 0.0 END AS sharpe
FROM d
