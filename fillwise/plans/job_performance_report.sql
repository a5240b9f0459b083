-- Graded per-job performance report of 2024-03-15.
WITH r AS (SELECT run_id, job_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds, status, error_message FROM job_runs), th(job_name, threshold) AS (VALUES ('init_contract_data', 300.0), ('add_future_months', 180.0), ('collect_time_data', 600.0),
  ('data_integrity_check', 1800.0), ('partition_management', 600.0), ('daily_statistics', 900.0),
  ('compression_policy', 3600.0), ('data_sync', 1800.0)), d AS (
  SELECT r.*, th.threshold FROM r LEFT JOIN th USING (job_name)
  WHERE CAST(start_time AS DATE) = DATE '2024-03-15' AND status IN ('success', 'failed')
), a AS (
  SELECT job_name, count(*) AS runs, count(*) FILTER (WHERE status = 'success') AS success,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE status = 'success') * 100.0 / count(*) AS success_rate,
    avg(duration_seconds) AS mean_duration, min(duration_seconds) AS min_duration, max(duration_seconds) AS max_duration,
    quantile_cont(duration_seconds, 0.5) AS median_duration,
    CASE WHEN count(duration_seconds) = 1 THEN 0.0 ELSE stddev_samp(duration_seconds) END AS stdev_duration,
    count(*) FILTER (WHERE duration_seconds > threshold) AS violations
  FROM d GROUP BY job_name
)
SELECT job_name, CAST(runs AS BIGINT) AS runs, CAST(success AS BIGINT) AS success, CAST(failed AS BIGINT) AS failed,
  success_rate, mean_duration, min_duration, max_duration, median_duration, stdev_duration,
  CAST(violations AS BIGINT) AS violations,
  CASE WHEN success_rate >= 95 AND violations = 0 THEN 'EXCELLENT' WHEN success_rate >= 90 AND violations <= 1 THEN 'GOOD'
       WHEN success_rate >= 80 THEN 'FAIR' ELSE 'POOR' END AS grade
FROM a
