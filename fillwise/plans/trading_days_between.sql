-- Trading, holiday and weekend days per market and month of 2024-01-01 .. 2024-06-30.
WITH m AS (SELECT DISTINCT market FROM market_holidays),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
h AS (SELECT DISTINCT market, holiday_date FROM market_holidays)
SELECT m.market, strftime(d.day, '%Y-%m') AS month,
  CAST(count(*) FILTER (WHERE isodow(d.day) <= 5 AND h.market IS NULL) AS BIGINT) AS trading_days,
  CAST(count(*) FILTER (WHERE isodow(d.day) <= 5 AND h.market IS NOT NULL) AS BIGINT) AS holidays,
  CAST(count(*) FILTER (WHERE isodow(d.day) > 5) AS BIGINT) AS weekend_days
FROM m CROSS JOIN d LEFT JOIN h ON h.market = m.market AND h.holiday_date = d.day
GROUP BY 1, 2
