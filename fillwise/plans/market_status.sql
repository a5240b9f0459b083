-- Hourly exchange status 11-15 March 2024: open flag, priority, session close and next open.
WITH seg AS (
  SELECT con_id, exchange, time_zone_id, trim(unnest(string_split(trading_hours, ';'))) AS seg FROM contracts
), ent AS (
  SELECT con_id, exchange, CAST(try_strptime(regexp_extract(seg, '^(\d{8}):', 1), '%Y%m%d') AS DATE) AS trading_date,
    false AS closed,
    timezone('UTC', timezone(time_zone_id, try_strptime(regexp_extract(seg, '^(\d{8}):(\d{4})-', 1) || regexp_extract(seg, '^(\d{8}):(\d{4})-', 2), '%Y%m%d%H%M'))) AS start_utc,
    timezone('UTC', timezone(time_zone_id, try_strptime(regexp_extract(seg, '-(\d{8}):(\d{4})$', 1) || regexp_extract(seg, '-(\d{8}):(\d{4})$', 2), '%Y%m%d%H%M'))) AS end_utc
  FROM seg WHERE regexp_full_match(seg, '\d{8}:\d{4}-\d{8}:\d{4}')
  UNION ALL
  SELECT con_id, exchange, CAST(try_strptime(regexp_extract(seg, '^(\d{8}):', 1), '%Y%m%d') AS DATE), true, NULL, NULL
  FROM seg WHERE regexp_full_match(seg, '\d{8}:CLOSED')
), sess AS (
  SELECT * FROM ent WHERE trading_date IS NOT NULL AND (closed OR (start_utc IS NOT NULL AND end_utc IS NOT NULL))
), xs AS (
  SELECT DISTINCT exchange, trading_date, start_utc, end_utc FROM sess WHERE NOT closed
), hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-11 00:00:00', TIMESTAMP '2024-03-15 23:00:00', INTERVAL 1 HOUR)) AS t), ex AS (SELECT DISTINCT exchange FROM xs)
SELECT ex.exchange, h.t,
  EXISTS (SELECT 1 FROM xs WHERE xs.exchange = ex.exchange AND h.t BETWEEN xs.start_utc AND xs.end_utc) AS is_open,
  CASE exchange WHEN 'SMART' THEN 'CRITICAL' WHEN 'NYSE' THEN 'CRITICAL' WHEN 'NASDAQ' THEN 'CRITICAL'
    WHEN 'CME' THEN 'HIGH' WHEN 'EUREX' THEN 'HIGH' WHEN 'HKFE' THEN 'NORMAL' WHEN 'JPX' THEN 'NORMAL' WHEN 'KRX' THEN 'NORMAL' ELSE 'LOW' END AS priority,
  (SELECT min(end_utc) FROM xs WHERE xs.exchange = ex.exchange AND h.t BETWEEN xs.start_utc AND xs.end_utc) AS next_close,
  (SELECT min(start_utc) FROM xs WHERE xs.exchange = ex.exchange AND xs.start_utc > h.t) AS next_open
FROM ex, hours h
