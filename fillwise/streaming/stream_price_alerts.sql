-- Moves of at least 1 % from the previous tick of the contract in arrival order.
WITH t AS (
  SELECT DISTINCT con_id, symbol, exchange, timezone('UTC', ts) AS ts, price, size, timezone('UTC', received_at) AS received_at
  FROM price_ticks WHERE price > 0
), p AS (
  SELECT con_id, ts, received_at, price, lag(price) OVER (PARTITION BY con_id ORDER BY received_at, ts, price) AS prev_price FROM t
), c AS (SELECT *, (price - prev_price) / prev_price * 100 AS change_pct FROM p WHERE prev_price IS NOT NULL)
SELECT con_id, ts, received_at, prev_price, price, change_pct,
  CASE WHEN abs(change_pct) >= 5 THEN 'critical' WHEN abs(change_pct) >= 3 THEN 'warning' ELSE 'info' END AS severity
FROM c WHERE abs(change_pct) >= 1
