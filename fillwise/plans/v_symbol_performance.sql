-- Per-symbol performance of all fills.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at,
         coalesce(realized_pnl, 0) AS pnl, coalesce(commission, 0) AS comm, executed_qty * executed_price AS turnover
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
)
SELECT symbol, CAST(count(*) AS BIGINT) AS total_trades, CAST(count(*) FILTER (WHERE pnl > 0) AS BIGINT) AS winning_trades,
  CAST(count(*) FILTER (WHERE pnl < 0) AS BIGINT) AS losing_trades, CAST(sum(pnl) AS DOUBLE) AS total_pnl, CAST(sum(pnl) AS DOUBLE) / count(*) AS avg_pnl,
  CAST(sum(comm) AS DOUBLE) AS total_commission, CAST(sum(executed_qty) AS DOUBLE) AS total_volume, min(time) AS first_trade, max(time) AS last_trade
FROM f GROUP BY symbol
