WITH futures AS (
  SELECT con_id, exchange, symbol,
         CASE WHEN regexp_full_match(last_trade_date, '[0-9]{8}') THEN try_strptime(last_trade_date, '%Y%m%d')::DATE
              WHEN regexp_full_match(last_trade_date, '[0-9]{6}') THEN last_day(try_strptime(last_trade_date || '01', '%Y%m%d')::DATE) END AS expiry
  FROM contracts WHERE sec_type = 'FUT' AND NOT contains(symbol, '!')
), closes AS (
  SELECT con_id, ts::DATE AS date, arg_max(price, (ts, received_at, price)) AS close
  FROM price_ticks WHERE price > 0 GROUP BY ALL
), returns AS (
  SELECT *, close / lag(close) OVER (PARTITION BY con_id ORDER BY date) - 1 AS return FROM closes
), nearest AS (
  SELECT f.exchange, f.symbol, r.* FROM returns r JOIN futures f USING (con_id) WHERE f.expiry >= r.date
  QUALIFY row_number() OVER (PARTITION BY f.exchange, f.symbol, r.date ORDER BY f.expiry, f.con_id) = 1
)
SELECT exchange, symbol, date, con_id, close, return,
       coalesce(con_id <> lag(con_id) OVER w, false) AS rolled,
       100 * exp(sum(ln(1 + coalesce(return, 0))) OVER (PARTITION BY exchange, symbol ORDER BY date)) AS level
FROM nearest WINDOW w AS (PARTITION BY exchange, symbol ORDER BY date)
