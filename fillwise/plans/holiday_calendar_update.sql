-- Fixed-date holidays of 2026 per market that are not yet in the calendar.
WITH f AS (
  SELECT market, month(holiday_date) AS m, day(holiday_date) AS dd, holiday_date, holiday_name FROM market_holidays WHERE is_fixed
), md AS (
  SELECT market, m, dd, arg_max(trim(holiday_name), holiday_date) FILTER (WHERE holiday_name IS NOT NULL) AS name
  FROM f GROUP BY 1, 2, 3
), n AS (
  SELECT market, CAST(try_strptime(printf('%04d-%02d-%02d', 2026, m, dd), '%Y-%m-%d') AS DATE) AS holiday_date,
         coalesce(name, market || ' Holiday') AS holiday_name, true AS is_fixed
  FROM md
)
SELECT * FROM n WHERE holiday_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM market_holidays h WHERE h.market = n.market AND h.holiday_date = n.holiday_date)
