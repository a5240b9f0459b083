-- Distinct open sessions per exchange sorted by opening time.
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
)
SELECT exchange, list({'trade_date': trading_date, 'open_utc': start_utc, 'close_utc': end_utc} ORDER BY start_utc, end_utc, trading_date) AS sessions
FROM xs GROUP BY exchange
