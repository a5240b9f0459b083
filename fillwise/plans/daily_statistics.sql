-- The thirteen trading statistics per day of 2024-01-01 .. 2024-06-30, zero-filled.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at,
         coalesce(realized_pnl, 0) AS pnl, coalesce(commission, 0) AS comm, executed_qty * executed_price AS turnover
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), s AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS session_date),
g AS (SELECT CAST(time AS DATE) AS session_date, CAST(count(*) AS BIGINT) AS total_trades, coalesce(CAST(sum(turnover) AS DOUBLE), 0.0) AS total_volume,
  coalesce(CAST(sum(pnl) AS DOUBLE), 0.0) AS gross_pnl, coalesce(CAST(sum(pnl - comm) AS DOUBLE), 0.0) AS net_pnl,
  coalesce(CAST(sum(comm) AS DOUBLE), 0.0) AS commission,
  CAST(count(*) FILTER (WHERE pnl > 0) AS BIGINT) AS win_trades, CAST(count(*) FILTER (WHERE pnl < 0) AS BIGINT) AS loss_trades,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE pnl > 0) * 100.0 / count(*) ELSE 0.0 END AS win_rate,
  coalesce(CAST(max(pnl) FILTER (WHERE pnl > 0) AS DOUBLE), 0.0) AS largest_win,
  coalesce(CAST(min(pnl) FILTER (WHERE pnl < 0) AS DOUBLE), 0.0) AS largest_loss,
  coalesce(CAST(sum(pnl) FILTER (WHERE pnl > 0) AS DOUBLE) / count(*) FILTER (WHERE pnl > 0), 0.0) AS avg_win,
  coalesce(CAST(sum(pnl) FILTER (WHERE pnl < 0) AS DOUBLE) / count(*) FILTER (WHERE pnl < 0), 0.0) AS avg_loss,
  CASE WHEN sum(pnl) FILTER (WHERE pnl < 0) < 0 THEN coalesce(CAST(sum(pnl) FILTER (WHERE pnl > 0) AS DOUBLE), 0.0) / abs(CAST(sum(pnl) FILTER (WHERE pnl < 0) AS DOUBLE)) ELSE 0.0 END AS profit_factor FROM f GROUP BY 1)
SELECT s.session_date, coalesce(total_trades, 0) AS total_trades, coalesce(total_volume, 0.0) AS total_volume, coalesce(gross_pnl, 0.0) AS gross_pnl,
  coalesce(net_pnl, 0.0) AS net_pnl, coalesce(commission, 0.0) AS commission, coalesce(win_trades, 0) AS win_trades,
  coalesce(loss_trades, 0) AS loss_trades, coalesce(win_rate, 0.0) AS win_rate, coalesce(largest_win, 0.0) AS largest_win,
  coalesce(largest_loss, 0.0) AS largest_loss, coalesce(avg_win, 0.0) AS avg_win, coalesce(avg_loss, 0.0) AS avg_loss,
  coalesce(profit_factor, 0.0) AS profit_factor
FROM s LEFT JOIN g USING (session_date)
