-- 14-bar simple RSI on hourly closes with 30/70 bands.
WITH h AS (
  SELECT con_id, date_trunc('hour', timezone('UTC', ts)) AS bar_time,
         first(price ORDER BY ts DESC, received_at DESC, price DESC) AS close
  FROM price_ticks WHERE price > 0 GROUP BY ALL
), c AS (
  SELECT *, close - lag(close) OVER (PARTITION BY con_id ORDER BY bar_time) AS change FROM h
), g AS (
  SELECT *,
    CASE WHEN count(change) OVER w = 14 THEN avg(greatest(change, 0)) OVER w END AS ag,
    CASE WHEN count(change) OVER w = 14 THEN avg(greatest(-change, 0)) OVER w END AS al
  FROM c
  WINDOW w AS (PARTITION BY con_id ORDER BY bar_time ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), r AS (
  SELECT con_id, bar_time,
    CASE WHEN ag IS NULL THEN NULL WHEN al = 0 AND ag = 0 THEN 50.0 WHEN al = 0 THEN 100.0
         ELSE 100 - 100 / (1 + ag / al) END AS rsi
  FROM g
)
SELECT con_id, bar_time, rsi,
       CASE WHEN rsi < 30 THEN 'buy' WHEN rsi > 70 THEN 'sell' ELSE 'hold' END AS signal
FROM r
