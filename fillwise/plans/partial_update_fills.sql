-- Fills after applying the latest later correction of each exec_id as a partial update.
WITH e AS (
  SELECT exec_id, executed_qty, executed_price, commission, realized_pnl, timezone('UTC', updated_at) AS updated_at,
    row_number() OVER (PARTITION BY exec_id ORDER BY updated_at, order_id NULLS FIRST, account_id, con_id, symbol, side, executed_qty,
      executed_price, commission NULLS FIRST, realized_pnl NULLS FIRST, exchange, time) AS up,
    row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC,
      side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) AS down
  FROM executions
), t AS (SELECT * FROM e WHERE up = 1), p AS (SELECT * FROM e WHERE down = 1)
SELECT t.exec_id,
  CASE WHEN p.updated_at > t.updated_at THEN coalesce(p.commission, t.commission) ELSE t.commission END AS commission,
  CASE WHEN p.updated_at > t.updated_at THEN coalesce(p.realized_pnl, t.realized_pnl) ELSE t.realized_pnl END AS realized_pnl,
  CASE WHEN p.updated_at > t.updated_at THEN p.updated_at ELSE t.updated_at END AS updated_at,
  t.executed_qty, t.executed_price
FROM t JOIN p USING (exec_id)
