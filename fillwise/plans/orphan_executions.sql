-- Order ids on fills that have no order history.
SELECT order_id, CAST(count(*) AS BIGINT) AS fills FROM executions
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_updates WHERE order_id IS NOT NULL)
GROUP BY order_id
