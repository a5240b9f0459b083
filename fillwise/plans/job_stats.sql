-- Per-job statistics of runs started in the seven days before 2024-06-30.
WITH r AS (SELECT run_id, job_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds, status, error_message FROM job_runs)
SELECT job_name, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS success,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
  avg(duration_seconds) AS avg_duration, min(duration_seconds) AS min_duration, max(duration_seconds) AS max_duration,
  quantile_cont(duration_seconds, 0.5) AS p50, quantile_cont(duration_seconds, 0.95) AS p95,
  count(*) FILTER (WHERE status = 'success') * 100.0 / count(*) AS success_rate
FROM r WHERE start_time >= TIMESTAMP '2024-06-23 00:00:00' AND start_time < TIMESTAMP '2024-06-30 00:00:00'
GROUP BY job_name
