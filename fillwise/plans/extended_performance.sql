-- Sortino, Calmar, volatility, downside deviation, 5 % expected shortfall, longest drawdown run.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), d AS (
  SELECT CAST(g.day AS DATE) AS day, coalesce(CAST(n.net AS DOUBLE), 0.0) AS x
  FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS g(day)
  LEFT JOIN (SELECT CAST(time AS DATE) AS day, sum(coalesce(realized_pnl, 0) - coalesce(commission, 0)) AS net
             FROM f GROUP BY 1) n ON n.day = CAST(g.day AS DATE)
), c AS (
  SELECT day, x, sum(x) OVER (ORDER BY day) AS c FROM d
), p AS (
  SELECT day, x, c, max(c) OVER (ORDER BY day) AS peak FROM c
), runs AS (
  SELECT c < peak AS under, sum(CASE WHEN c < peak THEN 0 ELSE 1 END) OVER (ORDER BY day) AS grp FROM p
), longest AS (
  SELECT max(n) AS dd_days FROM (SELECT grp, count(*) AS n FROM runs WHERE under GROUP BY grp)
), q AS (SELECT quantile_cont(x, 0.05) AS p5 FROM d),
es AS (SELECT -avg(x) AS expected_shortfall FROM d, q WHERE x <= p5),
b AS (
  SELECT stddev_pop(x) AS volatility, sqrt(avg(pow(least(x, 0.0), 2))) AS downside_dev, avg(x) AS mean,
         sum(x) AS total, max(peak - c) AS max_dd
  FROM p
)
SELECT volatility, downside_dev,
       CASE WHEN downside_dev > 0 THEN mean / downside_dev ELSE 0.0 END AS sortino,
       max_dd,
       CASE WHEN max_dd > 0 THEN total / max_dd ELSE 0.0 END AS calmar,
       expected_shortfall, CAST(coalesce(dd_days, 0) AS BIGINT) AS dd_days
FROM b, es, longest
