-- Sharpe per contract from daily close-to-close returns with rf = 0.02 and population std.
WITH dc AS (
  SELECT con_id, CAST(timezone('UTC', ts) AS DATE) AS day, arg_max(price, (ts, received_at, price)) AS close
  FROM price_ticks WHERE price > 0 GROUP BY 1, 2
), dr AS (
  SELECT con_id, day, close / lag(close) OVER (PARTITION BY con_id ORDER BY day) - 1 AS ret FROM dc
)
SELECT con_id, CAST(count(ret) AS BIGINT) AS n,
  CASE WHEN stddev_pop(ret) > 0 THEN (avg(ret) - 0.02) / stddev_pop(ret) ELSE 0.0 END AS sharpe
FROM dr WHERE ret IS NOT NULL GROUP BY con_id
