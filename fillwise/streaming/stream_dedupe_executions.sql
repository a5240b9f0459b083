-- First delivery of every fill (earliest updated_at).
SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl, exchange,
  timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
FROM executions
QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at, order_id NULLS FIRST, account_id, con_id, symbol, side,
  executed_qty, executed_price, commission NULLS FIRST, realized_pnl NULLS FIRST, exchange, time) = 1
