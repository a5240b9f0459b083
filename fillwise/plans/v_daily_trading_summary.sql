-- Per day and symbol summary of all fills.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at,
         coalesce(realized_pnl, 0) AS pnl, coalesce(commission, 0) AS comm, executed_qty * executed_price AS turnover
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
)
SELECT CAST(time AS DATE) AS trade_date, symbol, CAST(count(*) AS BIGINT) AS trade_count, CAST(sum(executed_qty) AS DOUBLE) AS total_volume,
  CAST(sum(turnover) AS DOUBLE) AS total_turnover, CAST(sum(pnl) AS DOUBLE) AS total_pnl, CAST(sum(comm) AS DOUBLE) AS total_commission,
  avg(CAST(executed_price AS DOUBLE)) AS avg_price, CAST(min(executed_price) AS DOUBLE) AS min_price, CAST(max(executed_price) AS DOUBLE) AS max_price
FROM f GROUP BY 1, 2
