-- First fifty contracts on the collected exchanges by exchange, symbol and con_id.
SELECT CAST(row_number() OVER (ORDER BY exchange, symbol, con_id) AS INTEGER) AS rank, con_id, symbol, exchange, sec_type
FROM contracts WHERE exchange IN ('CME', 'CBOT', 'NYMEX', 'COMEX', 'EUREX', 'HKFE')
ORDER BY exchange, symbol, con_id LIMIT 50
