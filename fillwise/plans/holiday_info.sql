-- Per day of 2024-01-01 .. 2024-06-30: weekend flag, closed and open markets, holiday names.
WITH m(market) AS (VALUES ('US'), ('KR'), ('JP'), ('HK'), ('EU'), ('UK')),
fx(market, mo, dd) AS (VALUES ('US', 1, 1), ('US', 7, 4), ('US', 12, 25),
  ('KR', 1, 1), ('KR', 3, 1), ('KR', 5, 5), ('KR', 6, 6), ('KR', 8, 15), ('KR', 10, 3), ('KR', 10, 9), ('KR', 12, 25),
  ('JP', 1, 1), ('JP', 2, 11), ('JP', 2, 23), ('JP', 4, 29), ('JP', 5, 3), ('JP', 5, 4), ('JP', 5, 5), ('JP', 11, 3), ('JP', 11, 23)),
h AS (SELECT market, holiday_date AS day, max(trim(holiday_name)) AS name FROM market_holidays GROUP BY 1, 2), d AS (SELECT market, CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM m),
md AS (
  SELECT d.market, d.day, isodow(d.day) > 5 AS is_weekend, h.market IS NOT NULL OR fx.market IS NOT NULL AS is_holiday,
    CASE WHEN h.market IS NOT NULL OR fx.market IS NOT NULL THEN coalesce(h.name, d.market || ' Holiday') END AS holiday_name
  FROM d LEFT JOIN h ON h.market = d.market AND h.day = d.day
  LEFT JOIN fx ON fx.market = d.market AND fx.mo = month(d.day) AND fx.dd = day(d.day)
)
SELECT day, bool_or(is_weekend) AS is_weekend,
  list_sort(coalesce(list(market) FILTER (WHERE is_holiday), [])) AS markets_closed,
  list_sort(coalesce(list(market) FILTER (WHERE NOT is_holiday), [])) AS markets_open,
  coalesce(list({'market': market, 'holiday_name': holiday_name} ORDER BY market, holiday_name) FILTER (WHERE is_holiday), []) AS holiday_names
FROM md GROUP BY day
