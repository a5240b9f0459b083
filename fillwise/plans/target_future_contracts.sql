-- Distinct futures roots without the invalid marker.
SELECT DISTINCT symbol, exchange, currency FROM contracts WHERE sec_type = 'FUT' AND symbol NOT LIKE '%!%'
