-- Per exchange and calendar date of its trading hours: whether an open session exists.
WITH seg AS (
  SELECT exchange, trim(unnest(string_split(trading_hours, ';'))) AS seg, time_zone_id FROM contracts
), e AS (
  SELECT exchange, CAST(try_strptime(regexp_extract(seg, '^(\d{8}):', 1), '%Y%m%d') AS DATE) AS trading_date, true AS open,
    try_strptime(regexp_extract(seg, '^(\d{8}):(\d{4})-', 1) || regexp_extract(seg, '^(\d{8}):(\d{4})-', 2), '%Y%m%d%H%M') AS s,
    try_strptime(regexp_extract(seg, '-(\d{8}):(\d{4})$', 1) || regexp_extract(seg, '-(\d{8}):(\d{4})$', 2), '%Y%m%d%H%M') AS e
  FROM seg WHERE regexp_full_match(seg, '\d{8}:\d{4}-\d{8}:\d{4}')
  UNION ALL
  SELECT exchange, CAST(try_strptime(regexp_extract(seg, '^(\d{8}):', 1), '%Y%m%d') AS DATE), false, NULL, NULL
  FROM seg WHERE regexp_full_match(seg, '\d{8}:CLOSED')
)
SELECT exchange, trading_date, bool_or(open) AS is_trading_day FROM e
WHERE trading_date IS NOT NULL AND (NOT open OR (s IS NOT NULL AND e IS NOT NULL))
GROUP BY 1, 2
