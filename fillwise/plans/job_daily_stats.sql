-- Runs, average duration and successes per job and UTC day.
WITH r AS (SELECT run_id, job_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds, status, error_message FROM job_runs)
SELECT job_name, CAST(start_time AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS runs,
  avg(duration_seconds) AS avg_duration, CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS success
FROM r GROUP BY 1, 2
