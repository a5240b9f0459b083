-- The analytic copy after the sync equals the latest row per exec_id over the whole table.
SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
       exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
FROM executions
QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC,
  con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST,
  realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
