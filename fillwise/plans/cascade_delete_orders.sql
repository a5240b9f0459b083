-- Fills with the order reference cleared for orders whose last event is before 2024-02-01.
WITH f AS (
  SELECT exec_id, order_id FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), gone AS (
  SELECT order_id FROM order_updates GROUP BY order_id HAVING max(timezone('UTC', event_time)) < TIMESTAMP '2024-02-01 00:00:00'
)
SELECT exec_id, order_id AS original_order_id,
  CASE WHEN order_id IN (SELECT order_id FROM gone) THEN NULL ELSE order_id END AS order_id
FROM f
