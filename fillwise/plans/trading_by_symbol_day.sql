-- Per-symbol breakdown of the fills of 2024-03-15.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at,
         coalesce(realized_pnl, 0) AS pnl, coalesce(commission, 0) AS comm, executed_qty * executed_price AS turnover
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), d AS (SELECT * FROM f WHERE CAST(time AS DATE) = DATE '2024-03-15')
SELECT symbol, CAST(count(*) AS BIGINT) AS trades,
  CAST(sum(CASE WHEN side = 'BUY' THEN executed_qty ELSE 0 END) AS DOUBLE) AS buy_volume,
  CAST(sum(CASE WHEN side = 'SELL' THEN executed_qty ELSE 0 END) AS DOUBLE) AS sell_volume,
  CAST(sum(CASE WHEN side = 'BUY' THEN executed_qty ELSE 0 END) - sum(CASE WHEN side = 'SELL' THEN executed_qty ELSE 0 END) AS DOUBLE) AS net_volume,
  CAST(sum(turnover) AS DOUBLE) AS turnover, CAST(sum(pnl) AS DOUBLE) AS pnl, CAST(sum(comm) AS DOUBLE) AS commission,
  CAST(sum(pnl - comm) AS DOUBLE) AS net_pnl, avg(CAST(executed_price AS DOUBLE)) AS avg_price,
  CAST(max(executed_price) AS DOUBLE) AS high_price, CAST(min(executed_price) AS DOUBLE) AS low_price,
  CAST(max(executed_price) - min(executed_price) AS DOUBLE) AS price_range, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM d GROUP BY symbol
