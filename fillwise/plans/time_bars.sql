-- Five-minute OHLCV bars per contract, bins aligned to midnight UTC.
WITH t AS (
  SELECT DISTINCT con_id, symbol, exchange, timezone('UTC', ts) AS ts, price, size,
         timezone('UTC', received_at) AS received_at
  FROM price_ticks WHERE price > 0
)
SELECT con_id,
       time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '2000-01-01') AS bar_time,
       first(price ORDER BY ts, received_at, price) AS open,
       max(price) AS high,
       min(price) AS low,
       first(price ORDER BY ts DESC, received_at DESC, price DESC) AS close,
       CAST(sum(coalesce(size, 0)) AS BIGINT) AS volume,
       CAST(count(*) AS BIGINT) AS ticks
FROM t
GROUP BY ALL
