-- Newest bar per exchange and symbol across bar sizes.
WITH b AS (
  SELECT con_id, symbol, exchange, bar_size, timezone('UTC', bar_time) AS bar_time, open, high, low, close, volume, bar_count, wap,
         timezone('UTC', downloaded_at) AS downloaded_at FROM bar_history
)
SELECT exchange, symbol, con_id, bar_size, bar_time, open, high, low, close, volume FROM b
QUALIFY row_number() OVER (PARTITION BY exchange, symbol ORDER BY bar_time DESC, downloaded_at DESC,
  CASE bar_size WHEN '1 min' THEN 0 WHEN '5 mins' THEN 1 WHEN '1 hour' THEN 2 WHEN '1 day' THEN 3 ELSE 4 END,
  con_id DESC, close DESC) = 1
