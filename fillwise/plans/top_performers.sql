-- Twenty symbols with the highest net P&L.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at,
         coalesce(realized_pnl, 0) AS pnl, coalesce(commission, 0) AS comm, executed_qty * executed_price AS turnover
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), p AS (SELECT symbol, CAST(sum(pnl - comm) AS DOUBLE) AS pnl, CAST(count(*) AS BIGINT) AS trades FROM f GROUP BY symbol)
SELECT CAST(row_number() OVER (ORDER BY pnl DESC, symbol) AS INTEGER) AS rank, symbol, pnl, trades FROM p ORDER BY pnl DESC, symbol LIMIT 20
