-- Net P&L and fills of the 30 days up to 2024-06-28, zero-filled.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at,
         coalesce(realized_pnl, 0) AS pnl, coalesce(commission, 0) AS comm, executed_qty * executed_price AS turnover
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), s AS (SELECT CAST(unnest(generate_series(DATE '2024-05-30', DATE '2024-06-28', INTERVAL 1 DAY)) AS DATE) AS day),
g AS (SELECT CAST(time AS DATE) AS day, CAST(sum(pnl - comm) AS DOUBLE) AS pnl, count(*) AS n FROM f GROUP BY 1)
SELECT s.day, coalesce(g.pnl, 0.0) AS pnl, CAST(coalesce(g.n, 0) AS BIGINT) AS trades FROM s LEFT JOIN g USING (day)
