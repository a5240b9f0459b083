-- One bar per (con_id, bar_size, bar_time): latest download, then greatest close and volume.
WITH b AS (
  SELECT con_id, symbol, exchange, bar_size, timezone('UTC', bar_time) AS bar_time, open, high, low, close, volume, bar_count, wap,
         timezone('UTC', downloaded_at) AS downloaded_at FROM bar_history
)
SELECT * FROM b
QUALIFY row_number() OVER (PARTITION BY con_id, bar_size, bar_time ORDER BY downloaded_at DESC, close DESC, volume DESC,
  symbol DESC, exchange DESC, open DESC, high DESC, low DESC, bar_count DESC, wap DESC NULLS LAST) = 1
