-- Hourly bar completeness per contract between its first and last bar.
WITH b AS (
  SELECT con_id, symbol, exchange, bar_size, timezone('UTC', bar_time) AS bar_time, open, high, low, close, volume, bar_count, wap,
         timezone('UTC', downloaded_at) AS downloaded_at FROM bar_history
), a AS (
  SELECT con_id, count(*) AS n, count(DISTINCT bar_time) AS present, min(bar_time) AS f, max(bar_time) AS l
  FROM b WHERE bar_size = '1 hour' GROUP BY con_id
), e AS (
  SELECT *, greatest(0, (epoch(date_trunc('hour', l)) - epoch(date_trunc('hour', f + INTERVAL 3599999 MICROSECOND))) // 3600 + 1) AS expected FROM a
)
SELECT con_id, CAST(expected AS BIGINT) AS expected, CAST(present AS BIGINT) AS present, CAST(expected - present AS BIGINT) AS missing,
  CAST(n - present AS BIGINT) AS duplicates, present * 100.0 / expected AS completion_pct
FROM e
