-- First versus last seven daily average durations per job over the thirty days before 2024-06-30.
WITH r AS (SELECT run_id, job_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds, status, error_message FROM job_runs), d AS (
  SELECT job_name, CAST(start_time AS DATE) AS day, avg(duration_seconds) AS a,
         count(*) FILTER (WHERE status = 'success') * 100.0 / count(*) AS rate
  FROM r WHERE start_time >= TIMESTAMP '2024-05-31 00:00:00' AND start_time < TIMESTAMP '2024-06-30 00:00:00'
  GROUP BY 1, 2 HAVING avg(duration_seconds) IS NOT NULL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY day) AS up,
            row_number() OVER (PARTITION BY job_name ORDER BY day DESC) AS down FROM d
), g AS (
  SELECT job_name, count(*) AS days, avg(a) FILTER (WHERE up <= 7) AS first7, avg(a) FILTER (WHERE down <= 7) AS last7,
         max(a) FILTER (WHERE down = 1) AS latest_avg, avg(rate) AS mean_success_rate
  FROM k GROUP BY 1 HAVING count(*) >= 7
)
SELECT job_name, CAST(days AS BIGINT) AS days, first7, last7, (last7 - first7) / first7 * 100 AS change_pct,
  CASE WHEN (last7 - first7) / first7 * 100 > 10 THEN 'increasing'
       WHEN (last7 - first7) / first7 * 100 < -10 THEN 'decreasing' ELSE 'stable' END AS trend,
  latest_avg, mean_success_rate
FROM g
