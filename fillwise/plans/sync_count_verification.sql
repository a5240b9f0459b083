-- Source row counts against the distinct-row copies of five tables.
WITH c AS (
  SELECT 'executions' AS table_name, (SELECT count(*) FROM executions) AS s, (SELECT count(*) FROM (SELECT DISTINCT * FROM executions)) AS t
  UNION ALL SELECT 'order_updates', (SELECT count(*) FROM order_updates), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates))
  UNION ALL SELECT 'price_ticks', (SELECT count(*) FROM price_ticks), (SELECT count(*) FROM (SELECT DISTINCT * FROM price_ticks))
  UNION ALL SELECT 'bar_history', (SELECT count(*) FROM bar_history), (SELECT count(*) FROM (SELECT DISTINCT * FROM bar_history))
  UNION ALL SELECT 'position_snapshots', (SELECT count(*) FROM position_snapshots), (SELECT count(*) FROM (SELECT DISTINCT * FROM position_snapshots))
)
SELECT table_name, CAST(s AS BIGINT) AS source_rows, CAST(t AS BIGINT) AS target_rows, CAST(abs(s - t) AS BIGINT) AS diff,
  CASE WHEN s = 0 THEN 0.0 ELSE abs(s - t) * 100.0 / s END AS diff_pct,
  CASE WHEN (CASE WHEN s = 0 THEN 0.0 ELSE abs(s - t) * 100.0 / s END) < 1 THEN 'ok' ELSE 'mismatch' END AS status
FROM c
