-- Overall statistics of runs started in the seven days before 2024-06-30.
WITH r AS (SELECT run_id, job_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds, status, error_message FROM job_runs), w AS (SELECT * FROM r WHERE start_time >= TIMESTAMP '2024-06-23 00:00:00' AND start_time < TIMESTAMP '2024-06-30 00:00:00')
SELECT CAST(count(*) AS BIGINT) AS total_runs, CAST(count(DISTINCT job_name) AS BIGINT) AS jobs,
  avg(duration_seconds) AS avg_duration, sum(duration_seconds) AS total_duration,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE status = 'success') * 100.0 / count(*) ELSE 0.0 END AS success_rate
FROM w
