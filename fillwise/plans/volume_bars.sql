-- Volume bars: a new bar each time cumulative size crosses a multiple of 5000.
WITH t AS (
  SELECT DISTINCT con_id, symbol, exchange, timezone('UTC', ts) AS ts, price, size,
         timezone('UTC', received_at) AS received_at
  FROM price_ticks WHERE price > 0
), c AS (
  SELECT *, sum(coalesce(size, 0)) OVER (PARTITION BY con_id ORDER BY ts, received_at, price
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - coalesce(size, 0) AS cum
  FROM t
)
SELECT con_id, CAST(floor(cum / 5000) + 1 AS BIGINT) AS bar_no,
       min(ts) AS start_ts, max(ts) AS end_ts,
       first(price ORDER BY ts, received_at, price) AS open,
       max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, received_at DESC, price DESC) AS close,
       CAST(sum(coalesce(size, 0)) AS BIGINT) AS volume
FROM c
GROUP BY ALL
