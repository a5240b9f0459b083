-- Runs and average duration per job and UTC hour of day.
WITH r AS (SELECT run_id, job_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds, status, error_message FROM job_runs)
SELECT job_name, CAST(hour(start_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS runs, avg(duration_seconds) AS avg_duration
FROM r GROUP BY 1, 2
