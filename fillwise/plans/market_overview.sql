-- Latest daily close of the most-ticked contract, its change against the previous close and a sentiment.
WITH b AS (SELECT con_id FROM price_ticks WHERE price > 0 GROUP BY con_id ORDER BY count(*) DESC, con_id LIMIT 1),
c AS (
  SELECT con_id, CAST(timezone('UTC', ts) AS DATE) AS day, arg_max(price, (ts, received_at, price)) AS close
  FROM price_ticks WHERE price > 0 AND con_id = (SELECT con_id FROM b) GROUP BY 1, 2
), l AS (SELECT *, lag(close) OVER (ORDER BY day) AS prev FROM c QUALIFY row_number() OVER (ORDER BY day DESC) = 1)
SELECT con_id, day, close AS price, close - prev AS change, CASE WHEN prev <> 0 THEN (close - prev) / prev * 100 END AS change_pct,
  CASE WHEN close - prev > 0 THEN 'bullish' WHEN close - prev < 0 THEN 'bearish' ELSE 'neutral' END AS sentiment
FROM l
