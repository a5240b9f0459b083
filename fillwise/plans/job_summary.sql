-- Runs, successes, failures and mean duration per job.
SELECT job_name, CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS success,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed, avg(duration_seconds) AS avg_duration
FROM job_runs GROUP BY job_name
