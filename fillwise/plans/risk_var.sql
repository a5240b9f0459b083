-- Per account: historical VaR 95/99, beta and correlation to the most-ticked contract, largest weight.
WITH dc AS (
  SELECT con_id, CAST(timezone('UTC', ts) AS DATE) AS day, arg_max(price, (ts, received_at, price)) AS close
  FROM price_ticks WHERE price > 0 GROUP BY 1, 2
), dr AS (
  SELECT con_id, day, close / lag(close) OVER (PARTITION BY con_id ORDER BY day) - 1 AS ret FROM dc
), bench_id AS (
  SELECT con_id FROM price_ticks WHERE price > 0 GROUP BY con_id ORDER BY count(*) DESC, con_id LIMIT 1
), bench AS (SELECT day, ret AS b FROM dr WHERE ret IS NOT NULL AND con_id = (SELECT con_id FROM bench_id)),
p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), h AS (
  SELECT account_id, con_id, CAST(position AS DOUBLE) * market_price AS x FROM p WHERE position <> 0
), w AS (SELECT account_id, con_id, x / sum(abs(x)) OVER (PARTITION BY account_id) AS weight FROM h),
series AS (
  SELECT a.account_id, bench.day, bench.b,
    coalesce((SELECT sum(w.weight * dr.ret) FROM w JOIN dr ON dr.con_id = w.con_id
              WHERE w.account_id = a.account_id AND dr.day = bench.day AND dr.ret IS NOT NULL), 0.0) AS pr
  FROM (SELECT DISTINCT account_id FROM w) a CROSS JOIN bench
), s AS (
  SELECT account_id, -quantile_cont(pr, 0.05) AS var95, -quantile_cont(pr, 0.01) AS var99,
    CASE WHEN var_pop(b) > 1e-18 THEN covar_pop(pr, b) / var_pop(b) END AS beta,
    CASE WHEN var_pop(b) > 1e-18 AND var_pop(pr) > 1e-18 THEN corr(pr, b) END AS correlation
  FROM series GROUP BY account_id
)
SELECT s.account_id, var95, var99, beta, correlation, m.max_weight
FROM s JOIN (SELECT account_id, max(abs(weight)) AS max_weight FROM w GROUP BY 1) m USING (account_id)
