-- Stored non-zero positions that differ from the fills by more than 0.0001.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), a AS (
  SELECT account_id, con_id,
         CAST(sum(CASE WHEN side = 'BUY' THEN executed_qty ELSE -executed_qty END) AS DOUBLE) AS rp,
         CAST(sum(CASE WHEN side = 'BUY' THEN executed_qty ELSE -executed_qty END * executed_price) AS DOUBLE) AS rc
  FROM f GROUP BY 1, 2
), j AS (
  SELECT p.account_id, p.con_id, p.symbol, CAST(p.position AS DOUBLE) AS stored_position,
         coalesce(a.rp, 0.0) AS recalc_position,
         coalesce(CASE WHEN a.rp = 0 THEN 0.0 ELSE a.rc / a.rp END, 0.0) AS corrected_avg_price
  FROM p LEFT JOIN a USING (account_id, con_id) WHERE p.position <> 0
)
SELECT account_id, con_id, symbol, stored_position, recalc_position, stored_position - recalc_position AS diff,
       corrected_avg_price
FROM j WHERE abs(stored_position - recalc_position) > 0.0001
