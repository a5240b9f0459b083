WITH sizes AS (
  SELECT * FROM (VALUES ('1 min', 60), ('5 mins', 300), ('1 hour', 3600), ('1 day', 86400)) s(bar_size, seconds)
), since AS (SELECT con_id, bar_size, min(bar_time) AS since FROM bar_history GROUP BY ALL),
ticks AS (SELECT DISTINCT * FROM price_ticks WHERE price > 0),
binned AS (
  SELECT t.*, s.bar_size, make_timestamp((epoch_us(t.ts) // (1000000::BIGINT * s.seconds)) * 1000000 * s.seconds) AS bar_time
  FROM ticks t, sizes s
)
SELECT b.con_id, b.bar_size, b.bar_time, arg_min(price, (ts, received_at, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, received_at, price)) AS close, sum(coalesce(size, 0))::BIGINT AS volume, count(*) AS ticks
FROM binned b JOIN since USING (con_id, bar_size)
WHERE b.bar_time >= since
GROUP BY b.con_id, b.bar_size, b.bar_time
HAVING NOT EXISTS (SELECT 1 FROM bar_history h WHERE h.con_id = b.con_id AND h.bar_size = b.bar_size AND h.bar_time = b.bar_time)
