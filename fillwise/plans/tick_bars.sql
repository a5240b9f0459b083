-- Bars of 100 consecutive ticks per contract; a short last group is dropped.
WITH t AS (
  SELECT DISTINCT con_id, symbol, exchange, timezone('UTC', ts) AS ts, price, size,
         timezone('UTC', received_at) AS received_at
  FROM price_ticks WHERE price > 0
), n AS (
  SELECT *, (row_number() OVER (PARTITION BY con_id ORDER BY ts, received_at, price) - 1) // 100 + 1 AS bar_no
  FROM t
)
SELECT con_id, CAST(bar_no AS BIGINT) AS bar_no,
       min(ts) AS start_ts, max(ts) AS end_ts,
       first(price ORDER BY ts, received_at, price) AS open,
       max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, received_at DESC, price DESC) AS close,
       CAST(sum(coalesce(size, 0)) AS BIGINT) AS volume
FROM n
GROUP BY con_id, bar_no
HAVING count(*) = 100
