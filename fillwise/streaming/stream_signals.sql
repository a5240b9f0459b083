-- Signal of each contract's last hourly close from its last 10 and 20 closes.
WITH h AS (
  SELECT con_id, date_trunc('hour', timezone('UTC', ts)) AS bar_time, arg_max(price, (ts, received_at, price)) AS close
  FROM price_ticks WHERE price > 0 GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY con_id ORDER BY bar_time DESC) AS rk FROM h),
a AS (
  SELECT con_id, max(bar_time) AS bar_time, count(*) FILTER (WHERE rk <= 20) AS n,
    avg(close) FILTER (WHERE rk <= 10) AS f, avg(close) FILTER (WHERE rk <= 20) AS s,
    sum(CAST(close AS DECIMAL(18,8))) FILTER (WHERE rk <= 10) * 20 AS fs, sum(CAST(close AS DECIMAL(18,8))) FILTER (WHERE rk <= 20) * 10 AS ss
  FROM r GROUP BY con_id
)
SELECT con_id, bar_time, CASE WHEN n >= 10 THEN f END AS fast, CASE WHEN n >= 20 THEN s END AS slow,
  CASE WHEN n >= 20 AND fs > ss THEN 'buy' WHEN n >= 20 AND fs < ss THEN 'sell' ELSE 'hold' END AS action
FROM a
