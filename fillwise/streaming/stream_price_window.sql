-- Per contract, the ticks within two hours of its newest exchange time.
WITH t AS (
  SELECT DISTINCT con_id, symbol, exchange, timezone('UTC', ts) AS ts, price, size, timezone('UTC', received_at) AS received_at
  FROM price_ticks WHERE price > 0
), m AS (SELECT con_id, max(ts) AS newest FROM t GROUP BY con_id)
SELECT t.con_id, t.ts, t.received_at, t.price, t.size FROM t JOIN m USING (con_id) WHERE t.ts > m.newest - INTERVAL 2 HOUR
