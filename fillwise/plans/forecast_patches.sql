-- Scaled 16-close patches (stride 8) of each contract's latest 512 hourly closes.
WITH h AS (
  SELECT con_id, date_trunc('hour', timezone('UTC', ts)) AS bar_time, arg_max(price, (ts, received_at, price)) AS close
  FROM price_ticks WHERE price > 0 GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY con_id ORDER BY bar_time DESC) AS rk FROM h),
c AS (
  SELECT con_id, avg(abs(close)) AS scale, list(close ORDER BY bar_time) AS ctx FROM r WHERE rk <= 512
  GROUP BY con_id HAVING count(*) = 512
)
SELECT con_id, CAST(p AS INTEGER) AS patch_no, list_transform(ctx[8 * p + 1 : 8 * p + 16], lambda x: x / scale) AS values, scale
FROM c, unnest(generate_series(0, 62)) AS u(p)
