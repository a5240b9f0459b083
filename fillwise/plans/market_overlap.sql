-- Daily minutes when two regions both have an open session.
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
), r AS (
  SELECT CASE WHEN exchange IN ('CME', 'CBOT', 'NYMEX', 'COMEX', 'NYSE', 'NASDAQ', 'ARCA', 'SMART') THEN 'us'
              WHEN exchange IN ('EUREX', 'ICEEU', 'LSE') THEN 'eu'
              WHEN exchange IN ('HKFE', 'SGX', 'JPX', 'KSE', 'KRX') THEN 'cn' ELSE 'other' END AS region, start_utc, end_utc
  FROM xs
), g AS (
  SELECT *, CASE WHEN max(end_utc) OVER (PARTITION BY region ORDER BY start_utc, end_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_utc THEN 0 ELSE 1 END AS new
  FROM r
), k AS (SELECT *, sum(new) OVER (PARTITION BY region ORDER BY start_utc, end_utc ROWS UNBOUNDED PRECEDING) AS grp FROM g),
m AS (SELECT region, min(start_utc) AS s, max(end_utc) AS e FROM k GROUP BY region, grp),
p AS (
  SELECT region, CAST(d AS DATE) AS utc_date, greatest(s, CAST(d AS TIMESTAMP)) AS s, least(e, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY) AS e
  FROM m, unnest(generate_series(CAST(CAST(s AS DATE) AS TIMESTAMP), CAST(CAST(e AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS u(d)
)
SELECT a.region AS region_a, b.region AS region_b, a.utc_date,
  sum((epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 60e6) AS overlap_minutes
FROM p a JOIN p b ON a.utc_date = b.utc_date AND a.region < b.region AND least(a.e, b.e) > greatest(a.s, b.s)
WHERE a.e > a.s AND b.e > b.s
GROUP BY 1, 2, 3
