-- Ten largest fills by turnover above 100 000 and five worst losses below -1 000 on 2024-03-15.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), d AS (
  SELECT *, executed_qty * executed_price AS turnover FROM f WHERE CAST(time AS DATE) = DATE '2024-03-15'
), big AS (
  SELECT 'large_trade' AS event_type, CAST(row_number() OVER (ORDER BY turnover DESC, exec_id) AS INTEGER) AS rank, *
  FROM d WHERE turnover > 100000
), loss AS (
  SELECT 'large_loss' AS event_type, CAST(row_number() OVER (ORDER BY realized_pnl, exec_id) AS INTEGER) AS rank, *
  FROM d WHERE realized_pnl < -1000
)
SELECT event_type, rank, exec_id, symbol, side, CAST(turnover AS DOUBLE) AS turnover,
       CAST(realized_pnl AS DOUBLE) AS realized_pnl, time
FROM (SELECT * FROM big WHERE rank <= 10 UNION ALL SELECT * FROM loss WHERE rank <= 5)
