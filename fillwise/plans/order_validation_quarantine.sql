-- Order rows with validity and the first failing rule.
WITH v AS (
  SELECT *, CASE WHEN coalesce(action NOT IN ('BUY', 'SELL'), true) THEN 'action'
                 WHEN coalesce(order_type NOT IN ('MKT', 'LMT', 'STP', 'STP LMT'), true) THEN 'order_type'
                 WHEN coalesce(tif NOT IN ('DAY', 'GTC', 'IOC', 'GTD'), true) THEN 'tif'
                 WHEN coalesce(NOT total_quantity > 0, true) THEN 'quantity' END AS reason
  FROM order_updates
)
SELECT order_id, account_id, con_id, symbol, action, order_type, total_quantity, lmt_price, tif, status, filled_qty,
  remaining_qty, timezone('UTC', event_time) AS event_time, reason IS NULL AS is_valid, reason
FROM v
