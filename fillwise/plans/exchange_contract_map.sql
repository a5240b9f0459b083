-- Intervals to collect per active contract, with the bars downloaded so far.
WITH w AS (
  SELECT DISTINCT con_id, is_live = 'Y' AS is_live, trim(unnest(string_split(intervals, ','))) AS interval
  FROM contract_intervals WHERE is_active = 'Y'
), b AS (
  SELECT con_id, CASE bar_size WHEN '1 min' THEN '1m' WHEN '5 mins' THEN '5m' WHEN '1 hour' THEN '1h' WHEN '1 day' THEN '1d' END AS interval,
    count(DISTINCT bar_time) AS bars, max(bar_time) AS newest_bar
  FROM bar_history GROUP BY ALL
)
SELECT w.con_id, w.interval, c.symbol, c.exchange, e.region, w.is_live, coalesce(b.bars, 0) AS bars, b.newest_bar
FROM w JOIN contracts c USING (con_id) LEFT JOIN exchanges e ON e.exchange = c.exchange
LEFT JOIN b ON b.con_id = w.con_id AND b.interval = w.interval
WHERE w.interval <> ''
