-- Distinct symbols with exchange, currency and type from the contract master.
SELECT DISTINCT symbol, exchange, currency, sec_type FROM contracts WHERE symbol IS NOT NULL
