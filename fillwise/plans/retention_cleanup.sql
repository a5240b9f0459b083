-- Rows before, deleted and kept under the retention policy as of 2024-06-30.
WITH b AS (
  SELECT bar_size, timezone('UTC', bar_time) AS bar_time,
    CASE bar_size WHEN '1 min' THEN TIMESTAMP '2024-06-23 00:00:00' WHEN '5 mins' THEN TIMESTAMP '2024-05-31 00:00:00'
                  WHEN '1 hour' THEN TIMESTAMP '2024-04-01 00:00:00' WHEN '1 day' THEN TIMESTAMP '2023-07-01 00:00:00' END AS cut
  FROM bar_history
)
SELECT 'bar_history' AS table_name, bar_size, CAST(count(*) AS BIGINT) AS rows_before,
  CAST(count(*) FILTER (WHERE cut IS NOT NULL AND bar_time < cut) AS BIGINT) AS rows_deleted,
  CAST(count(*) - count(*) FILTER (WHERE cut IS NOT NULL AND bar_time < cut) AS BIGINT) AS rows_kept
FROM b GROUP BY bar_size
UNION ALL
SELECT 'executions', NULL, CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE timezone('UTC', time) < TIMESTAMP '2024-01-02 00:00:00') AS BIGINT),
  CAST(count(*) FILTER (WHERE timezone('UTC', time) >= TIMESTAMP '2024-01-02 00:00:00') AS BIGINT)
FROM executions
