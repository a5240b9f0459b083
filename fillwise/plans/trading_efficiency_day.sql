-- Win/loss efficiency of 2024-03-15 over all its fills.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), g AS (
  SELECT CAST(coalesce(realized_pnl, 0) AS DOUBLE) AS pnl, CAST(coalesce(commission, 0) AS DOUBLE) AS comm,
         CAST(executed_qty * executed_price AS DOUBLE) AS t
  FROM f WHERE CAST(time AS DATE) = DATE '2024-03-15'
), a AS (
  SELECT CASE WHEN count(*) > 0 THEN sum(CASE WHEN pnl > 0 THEN pnl ELSE 0 END) / count(*) ELSE 0.0 END AS avg_win,
         CASE WHEN count(*) > 0 THEN sum(CASE WHEN pnl < 0 THEN -pnl ELSE 0 END) / count(*) ELSE 0.0 END AS avg_loss,
         CAST(count(*) FILTER (WHERE pnl > 0) AS BIGINT) AS wins,
         CAST(count(*) FILTER (WHERE pnl < 0) AS BIGINT) AS losses,
         coalesce(avg(CASE WHEN t > 0 THEN comm / t * 100 END), 0.0) AS commission_rate
  FROM g
)
SELECT avg_win, avg_loss, wins, losses, commission_rate,
       CASE WHEN avg_loss = 0 THEN 0.0 ELSE avg_win / avg_loss END AS win_loss_ratio
FROM a
