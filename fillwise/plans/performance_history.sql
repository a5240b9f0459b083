-- Daily equity from 100 000 capital, daily and cumulative return, drawdown, turnover and fills.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), s AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
g AS (SELECT CAST(time AS DATE) AS day, CAST(sum(coalesce(realized_pnl, 0) - coalesce(commission, 0)) AS DOUBLE) AS pnl,
        CAST(sum(executed_qty * executed_price) AS DOUBLE) AS volume, count(*) AS trades FROM f GROUP BY 1),
d AS (SELECT s.day, coalesce(g.pnl, 0.0) AS pnl, coalesce(g.volume, 0.0) AS volume, coalesce(g.trades, 0) AS trades FROM s LEFT JOIN g USING (day)),
e AS (SELECT *, 100000 + sum(pnl) OVER (ORDER BY day) AS equity FROM d)
SELECT day, equity, pnl / coalesce(lag(equity) OVER (ORDER BY day), 100000) * 100 AS daily_return,
  (equity - 100000) / 100000 * 100 AS cumulative_return,
  (max(equity) OVER (ORDER BY day) - equity) / max(equity) OVER (ORDER BY day) * 100 AS drawdown,
  volume, CAST(trades AS BIGINT) AS trades
FROM e
