-- Tick direction against the previous tick of the contract.
WITH t AS (
  SELECT DISTINCT con_id, symbol, exchange, timezone('UTC', ts) AS ts, price, size, timezone('UTC', received_at) AS received_at
  FROM price_ticks WHERE price > 0
), p AS (
  SELECT con_id, ts, received_at, price, lag(price) OVER (PARTITION BY con_id ORDER BY ts, received_at, price) AS prev FROM t
)
SELECT con_id, ts, received_at, price,
  CASE WHEN prev IS NULL THEN NULL WHEN price > prev THEN 'up' WHEN price < prev THEN 'down' ELSE 'neutral' END AS direction
FROM p
