-- Backups per type as of 2024-06-30, and what their retention frees.
WITH f AS (
  SELECT *, coalesce(size_bytes, 0) AS size, timezone('UTC', backup_time) < TIMESTAMP '2024-06-30'
      - to_days(CASE backup_type WHEN 'daily' THEN 7 WHEN 'weekly' THEN 30 WHEN 'monthly' THEN 365 ELSE 100000 END) AS expired
  FROM backup_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY written_at DESC, file_id DESC) = 1
)
SELECT backup_type, count(DISTINCT backup_time) AS backups, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes,
  min(backup_time) AS oldest, max(backup_time) AS newest, count(DISTINCT backup_time) FILTER (WHERE expired) AS expired_backups,
  CAST(coalesce(sum(size) FILTER (WHERE expired), 0) AS BIGINT) AS freed_bytes
FROM f GROUP BY backup_type
