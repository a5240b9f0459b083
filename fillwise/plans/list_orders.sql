-- Current state of every order, newest first.
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC,
    CASE status WHEN 'PreSubmitted' THEN 0 WHEN 'Submitted' THEN 1 WHEN 'Filled' THEN 2 WHEN 'Cancelled' THEN 3
                WHEN 'Inactive' THEN 4 WHEN 'ApiCancelled' THEN 5 ELSE -1 END DESC) AS rk
  FROM order_updates
)
SELECT order_id, account_id, symbol, action, order_type, CAST(total_quantity AS DOUBLE) AS total_quantity, status,
  CAST(filled_qty AS DOUBLE) AS filled_qty, CAST(remaining_qty AS DOUBLE) AS remaining_qty,
  timezone('UTC', event_time) AS last_update, status IN ('PreSubmitted', 'Submitted') AS is_open
FROM k WHERE rk = 1 ORDER BY event_time DESC, order_id DESC
