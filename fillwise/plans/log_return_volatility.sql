-- Population std of tick-to-tick log returns per contract.
WITH t AS (
  SELECT DISTINCT con_id, symbol, exchange, timezone('UTC', ts) AS ts, price, size, timezone('UTC', received_at) AS received_at
  FROM price_ticks WHERE price > 0
), p AS (
  SELECT con_id, ln(price / lag(price) OVER (PARTITION BY con_id ORDER BY ts, received_at, price)) AS r FROM t
)
SELECT con_id, CAST(count(*) AS BIGINT) AS ticks, CASE WHEN count(*) < 2 THEN 0.0 ELSE coalesce(stddev_pop(r), 0.0) END AS volatility
FROM p GROUP BY con_id
