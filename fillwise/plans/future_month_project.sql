-- Futures contracts with their contract month (first six characters of the last trading date).
SELECT con_id, symbol, exchange, local_symbol, last_trade_date, coalesce(substr(last_trade_date, 1, 6), '') AS contract_month, multiplier, min_tick
FROM contracts WHERE sec_type = 'FUT'
