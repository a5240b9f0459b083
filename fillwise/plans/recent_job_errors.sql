-- Five newest failed runs per job.
WITH r AS (SELECT run_id, job_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds, status, error_message FROM job_runs), k AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY start_time DESC, run_id DESC) AS rk FROM r WHERE status = 'failed'
)
SELECT job_name, CAST(rk AS INTEGER) AS rank, run_id, start_time, error_message FROM k WHERE rk <= 5
