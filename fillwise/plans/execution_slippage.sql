WITH fills AS (
  SELECT * FROM executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, commission DESC NULLS LAST) = 1
), market AS (
  SELECT con_id, ts, max(received_at) AS received_at, arg_max(price, (received_at, price)) AS price
  FROM price_ticks WHERE price > 0 GROUP BY con_id, ts
)
SELECT f.exec_id, f.account_id, f.con_id, f.side, m.ts AS market_ts, m.price AS market_price,
       (f.executed_price::DOUBLE - m.price) * if(f.side = 'BUY', 1, -1) / m.price * 10000 AS slippage_bps,
       (f.executed_price::DOUBLE - m.price) * if(f.side = 'BUY', 1, -1) * f.executed_qty::DOUBLE AS cost
FROM fills f ASOF LEFT JOIN market m ON f.con_id = m.con_id AND f.time >= m.ts
