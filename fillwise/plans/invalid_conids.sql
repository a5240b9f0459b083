-- Contract ids on bars, ticks and positions missing from the contract master.
SELECT 'bar_history' AS table_name, con_id, CAST(count(*) AS BIGINT) AS rows FROM bar_history
WHERE con_id IS NOT NULL AND con_id NOT IN (SELECT con_id FROM contracts) GROUP BY con_id
UNION ALL
SELECT 'price_ticks', con_id, CAST(count(*) AS BIGINT) FROM price_ticks
WHERE con_id IS NOT NULL AND con_id NOT IN (SELECT con_id FROM contracts) GROUP BY con_id
UNION ALL
SELECT 'position_snapshots', con_id, CAST(count(*) AS BIGINT) FROM position_snapshots
WHERE con_id IS NOT NULL AND con_id NOT IN (SELECT con_id FROM contracts) GROUP BY con_id
