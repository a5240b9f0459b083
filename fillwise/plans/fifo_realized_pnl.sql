-- FIFO realized P&L of every fill, net of the sell's commission.
WITH f AS (
  SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl,
         exchange, timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at
  FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST, account_id DESC, con_id DESC, symbol DESC, side DESC, executed_qty DESC, executed_price DESC, commission DESC NULLS LAST, realized_pnl DESC NULLS LAST, exchange DESC, time DESC) = 1
), s AS (
  SELECT *,
    sum(CASE WHEN side = 'BUY' THEN executed_qty ELSE 0 END) OVER w AS bought,
    sum(CASE WHEN side = 'SELL' THEN executed_qty ELSE 0 END) OVER w AS sold
  FROM f WINDOW w AS (PARTITION BY account_id, symbol ORDER BY time, exec_id ROWS UNBOUNDED PRECEDING)
), m AS (
  SELECT *,
    greatest(0, coalesce(max(CASE WHEN side = 'SELL' THEN sold - bought END)
      OVER (PARTITION BY account_id, symbol ORDER BY time, exec_id ROWS UNBOUNDED PRECEDING), 0)) AS m_incl,
    greatest(0, coalesce(max(CASE WHEN side = 'SELL' THEN sold - bought END)
      OVER (PARTITION BY account_id, symbol ORDER BY time, exec_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS m_excl
  FROM s
), lots AS (
  SELECT account_id, symbol, exec_id, time, executed_price, bought - executed_qty AS lo, bought AS hi FROM m WHERE side = 'BUY'
), sells AS (
  SELECT account_id, symbol, exec_id, time, executed_price, sold - executed_qty - m_excl AS lo, sold - m_incl AS hi
  FROM m WHERE side = 'SELL'
), matches AS (
  SELECT s.exec_id AS sell_exec_id, l.exec_id AS buy_exec_id, s.account_id, s.symbol,
         least(l.hi, s.hi) - greatest(l.lo, s.lo) AS q,
         l.executed_price AS buy_price, s.executed_price AS sell_price, l.time AS buy_time, s.time AS sell_time
  FROM sells s JOIN lots l ON l.account_id = s.account_id AND l.symbol = s.symbol
   AND least(l.hi, s.hi) > greatest(l.lo, s.lo)
), g AS (
  SELECT sell_exec_id, sum(q * (sell_price - buy_price)) AS gross FROM matches GROUP BY 1
)
SELECT f.exec_id, f.account_id, f.symbol, f.side, f.time,
       CAST(CASE WHEN f.side = 'BUY' THEN 0 ELSE coalesce(g.gross, 0) - coalesce(f.commission, 0) END AS DOUBLE) AS recalc_pnl
FROM f LEFT JOIN g ON g.sell_exec_id = f.exec_id
