-- Net quantity, net cost and net-cost average per (account_id, con_id) from fills.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), a AS (
  SELECT account_id, con_id, max(symbol) AS symbol,
         sum(CASE WHEN side = 'BUY' THEN executed_qty ELSE -executed_qty END) AS position,
         sum(CASE WHEN side = 'BUY' THEN executed_qty ELSE -executed_qty END * executed_price) AS net_cost
  FROM f GROUP BY 1, 2
)
SELECT account_id, con_id, symbol, CAST(position AS DOUBLE) AS position, CAST(net_cost AS DOUBLE) AS net_cost,
       CASE WHEN position = 0 THEN 0.0 ELSE CAST(net_cost AS DOUBLE) / CAST(position AS DOUBLE) END AS avg_price
FROM a
