-- Contract of every traded symbol; symbols missing from the master default to a stock with con_id 0.
WITH t AS (SELECT DISTINCT symbol FROM order_updates),
k AS (
  SELECT symbol, arg_max(con_id, (CASE WHEN sec_type = 'FUT' THEN 1 ELSE 0 END, coalesce(last_trade_date, ''), con_id)) AS con_id,
    arg_max(sec_type, (CASE WHEN sec_type = 'FUT' THEN 1 ELSE 0 END, coalesce(last_trade_date, ''), con_id)) AS sec_type,
    arg_max(exchange, (CASE WHEN sec_type = 'FUT' THEN 1 ELSE 0 END, coalesce(last_trade_date, ''), con_id)) AS exchange
  FROM contracts GROUP BY symbol
)
SELECT t.symbol, coalesce(k.con_id, 0) AS con_id, coalesce(k.sec_type, 'STK') AS sec_type, coalesce(k.exchange, 'SMART') AS exchange,
  k.con_id IS NULL AS defaulted
FROM t LEFT JOIN k USING (symbol)
