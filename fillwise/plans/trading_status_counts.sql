-- Open positions, orders submitted on 2024-06-28 and fills of that day, per account.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), ids AS (
  SELECT account_id FROM position_snapshots UNION SELECT account_id FROM order_updates UNION SELECT account_id FROM executions
)
SELECT ids.account_id,
  CAST((SELECT count(*) FROM p WHERE p.account_id = ids.account_id AND position <> 0) AS BIGINT) AS open_positions,
  CAST((SELECT count(DISTINCT order_id) FROM order_updates o WHERE o.account_id = ids.account_id AND status = 'Submitted'
        AND CAST(timezone('UTC', event_time) AS DATE) = DATE '2024-06-28') AS BIGINT) AS orders_today,
  CAST((SELECT count(*) FROM f WHERE f.account_id = ids.account_id AND CAST(time AS DATE) = DATE '2024-06-28') AS BIGINT) AS fills_today
FROM ids
