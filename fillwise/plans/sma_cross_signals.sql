-- 10/20 hourly moving-average cross signals (long side; short never filled).
WITH h AS (
  SELECT con_id, date_trunc('hour', timezone('UTC', ts)) AS bar_time,
         first(price ORDER BY ts DESC, received_at DESC, price DESC) AS close
  FROM price_ticks WHERE price > 0 GROUP BY ALL
), s AS (
  SELECT *,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS fast,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS slow,
    CASE WHEN count(close) OVER w10 = 10 THEN sum(CAST(close AS DECIMAL(18,8))) OVER w10 * 20 END AS fs,
    CASE WHEN count(close) OVER w20 = 20 THEN sum(CAST(close AS DECIMAL(18,8))) OVER w20 * 10 END AS ss
  FROM h
  WINDOW w10 AS (PARTITION BY con_id ORDER BY bar_time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY con_id ORDER BY bar_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT con_id, bar_time, close, fast, slow,
       coalesce(fs > ss, false) AS long_entry, coalesce(fs < ss, false) AS long_exit,
       false AS short_entry, false AS short_exit,
       coalesce(fs > ss, false) AS both_entry, coalesce(fs < ss, false) AS both_exit
FROM s
