-- Latest run per job and its total run count.
WITH r AS (SELECT run_id, job_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds, status, error_message FROM job_runs), k AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY start_time DESC, run_id DESC) AS rk,
         count(*) OVER (PARTITION BY job_name) AS runs_total FROM r
)
SELECT job_name, run_id, start_time, end_time, status, duration_seconds, CAST(runs_total AS BIGINT) AS runs_total FROM k WHERE rk = 1
