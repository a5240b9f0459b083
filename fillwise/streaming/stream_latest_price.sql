-- Current price per contract and its distinct tick count.
WITH t AS (
  SELECT DISTINCT con_id, symbol, exchange, timezone('UTC', ts) AS ts, price, size, timezone('UTC', received_at) AS received_at
  FROM price_ticks WHERE price > 0
)
SELECT con_id, arg_max(symbol, (ts, received_at, price, symbol)) AS symbol, arg_max(price, (ts, received_at, price, symbol)) AS price,
  max(ts) AS last_ts, CAST(count(*) AS BIGINT) AS ticks
FROM t GROUP BY con_id
