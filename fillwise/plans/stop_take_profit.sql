-- Each cross entry exited at the first later hourly close 2 % below or 5 % above the entry close.
WITH h AS (
  SELECT con_id, date_trunc('hour', timezone('UTC', ts)) AS bar_time, arg_max(price, (ts, received_at, price)) AS close
  FROM price_ticks WHERE price > 0 GROUP BY 1, 2
), s AS (
  SELECT *,
    coalesce(CASE WHEN count(close) OVER w10 = 10 THEN sum(CAST(close AS DECIMAL(18,8))) OVER w10 * 20 END
           > CASE WHEN count(close) OVER w20 = 20 THEN sum(CAST(close AS DECIMAL(18,8))) OVER w20 * 10 END, false) AS e
  FROM h
  WINDOW w10 AS (PARTITION BY con_id ORDER BY bar_time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY con_id ORDER BY bar_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), en AS (
  SELECT con_id, bar_time AS entry_time, close AS entry_price FROM (
    SELECT *, coalesce(lag(e) OVER (PARTITION BY con_id ORDER BY bar_time), false) AS pe FROM s
  ) WHERE e AND NOT pe
), x AS (
  SELECT en.*, (SELECT arg_min((h.bar_time, h.close), h.bar_time) FROM h
                WHERE h.con_id = en.con_id AND h.bar_time > en.entry_time
                  AND (h.close <= en.entry_price * (1 - 0.02) OR h.close >= en.entry_price * (1 + 0.05))) AS hit
  FROM en
)
SELECT con_id, entry_time, entry_price, hit[1] AS exit_time, hit[2] AS exit_price,
  CASE WHEN hit IS NULL THEN 'open' WHEN hit[2] <= entry_price * (1 - 0.02) THEN 'stop' ELSE 'target' END AS outcome,
  hit[2] / entry_price - 1 AS "return"
FROM x
