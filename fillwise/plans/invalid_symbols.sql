-- Order symbols that match no contract symbol exactly.
SELECT symbol, CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM order_updates
WHERE symbol NOT IN (SELECT symbol FROM contracts) GROUP BY symbol
