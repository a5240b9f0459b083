-- Fill-weighted win rate and P&L per fill per month.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at,
         coalesce(realized_pnl, 0) AS pnl, coalesce(commission, 0) AS comm, executed_qty * executed_price AS turnover
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), p AS (
  SELECT strftime(time, '%Y-%m') AS month, symbol, count(*) AS n, count(*) FILTER (WHERE pnl > 0) AS w, sum(pnl) AS p FROM f GROUP BY 1, 2
)
SELECT month, sum(w * 100.0 / n * n) / sum(n) AS win_rate, CAST(sum(p) AS DOUBLE) / sum(n) AS avg_pnl_per_trade, CAST(sum(n) AS BIGINT) AS trades
FROM p GROUP BY month
