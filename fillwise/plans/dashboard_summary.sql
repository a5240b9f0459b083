-- Dashboard headline per account on 2024-06-28.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), v AS (
  SELECT account_id, tag, currency, TRY_CAST(trim(value) AS DOUBLE) AS num
  FROM account_values
  QUALIFY row_number() OVER (PARTITION BY account_id, tag ORDER BY updated_at DESC) = 1
), a AS (
  SELECT account_id,
    sum(CASE WHEN CAST(time AS DATE) = DATE '2024-06-28' THEN coalesce(realized_pnl, 0) - coalesce(commission, 0) ELSE 0 END) AS daily,
    sum(CASE WHEN CAST(time AS DATE) BETWEEN DATE '2024-06-22' AND DATE '2024-06-28' THEN coalesce(realized_pnl, 0) - coalesce(commission, 0) ELSE 0 END) AS weekly,
    sum(CASE WHEN CAST(time AS DATE) BETWEEN DATE '2024-05-30' AND DATE '2024-06-28' THEN coalesce(realized_pnl, 0) - coalesce(commission, 0) ELSE 0 END) AS monthly,
    count(*) AS n, count(*) FILTER (WHERE realized_pnl > 0) AS wins
  FROM f GROUP BY 1
), ids AS (SELECT account_id FROM executions UNION SELECT account_id FROM position_snapshots),
j AS (
  SELECT ids.account_id,
    coalesce((SELECT num FROM v WHERE v.account_id = ids.account_id AND tag = 'NetLiquidation'), 0.0) AS equity,
    CAST(coalesce(a.daily, 0) AS DOUBLE) AS d, CAST(coalesce(a.weekly, 0) AS DOUBLE) AS w, CAST(coalesce(a.monthly, 0) AS DOUBLE) AS m,
    (SELECT count(*) FROM p WHERE p.account_id = ids.account_id AND position <> 0) AS open_positions,
    CASE WHEN a.n > 0 THEN a.wins * 100.0 / a.n ELSE 0.0 END AS win_rate
  FROM ids LEFT JOIN a USING (account_id)
)
SELECT account_id, equity,
  d AS daily_pnl, CASE WHEN equity - d > 0 THEN d / (equity - d) * 100 ELSE 0.0 END AS daily_pct,
  w AS weekly_pnl, CASE WHEN equity - w > 0 THEN w / (equity - w) * 100 ELSE 0.0 END AS weekly_pct,
  m AS monthly_pnl, CASE WHEN equity - m > 0 THEN m / (equity - m) * 100 ELSE 0.0 END AS monthly_pct,
  CAST(open_positions AS BIGINT) AS open_positions, win_rate
FROM j
