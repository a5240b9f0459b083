-- Per-job run counters and the five latest error messages, newest first.
SELECT job_name, CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS success,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed, avg(duration_seconds) AS avg_duration,
  coalesce(list(error_message ORDER BY start_time DESC, run_id DESC) FILTER (WHERE status = 'failed')[1:5], []) AS last_errors
FROM job_runs GROUP BY job_name
