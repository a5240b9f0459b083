-- Buys, sells, turnover, commission and P&L of 2024-03-15.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at,
         coalesce(realized_pnl, 0) AS pnl, coalesce(commission, 0) AS comm, executed_qty * executed_price AS turnover
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), d AS (SELECT * FROM f WHERE CAST(time AS DATE) = DATE '2024-03-15')
SELECT CAST(count(*) AS BIGINT) AS total_trades, CAST(count(*) FILTER (WHERE side = 'BUY') AS BIGINT) AS buy_trades,
  CAST(count(*) FILTER (WHERE side = 'SELL') AS BIGINT) AS sell_trades, coalesce(CAST(sum(turnover) AS DOUBLE), 0.0) AS total_volume,
  coalesce(CAST(sum(comm) AS DOUBLE), 0.0) AS total_commission, coalesce(CAST(sum(pnl) AS DOUBLE), 0.0) AS total_pnl,
  coalesce(CAST(sum(pnl) AS DOUBLE), 0.0) - coalesce(CAST(sum(comm) AS DOUBLE), 0.0) AS net_pnl
FROM d
