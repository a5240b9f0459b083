-- A restored backup equals the source table row for row.
SELECT order_id, account_id, con_id, symbol, action, order_type, total_quantity, lmt_price, tif, status, filled_qty,
  remaining_qty, timezone('UTC', event_time) AS event_time
FROM order_updates
