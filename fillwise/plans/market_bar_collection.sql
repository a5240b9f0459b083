-- One-minute OHLCV bars with tick count and VWAP per contract, with the region of their exchange.
WITH t AS (
  SELECT DISTINCT con_id, symbol, exchange, timezone('UTC', ts) AS ts, price, size, timezone('UTC', received_at) AS received_at
  FROM price_ticks WHERE price > 0
)
SELECT CASE WHEN max(exchange) IN ('CME', 'CBOT', 'NYMEX', 'COMEX') THEN 'us' WHEN max(exchange) IN ('EUREX', 'ICEEU') THEN 'eu'
            WHEN max(exchange) IN ('HKFE', 'SGX', 'JPX', 'KSE') THEN 'cn' ELSE 'us' END AS region,
  con_id, max(symbol) AS symbol, max(exchange) AS exchange, date_trunc('minute', ts) AS bar_time,
  first(price ORDER BY ts, received_at, price) AS open, max(price) AS high, min(price) AS low,
  first(price ORDER BY ts DESC, received_at DESC, price DESC) AS close,
  CAST(sum(coalesce(size, 0)) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS tick_count,
  CASE WHEN sum(coalesce(size, 0)) > 0 THEN sum(price * coalesce(size, 0)) / sum(coalesce(size, 0)) END AS vwap
FROM t GROUP BY con_id, date_trunc('minute', ts)
