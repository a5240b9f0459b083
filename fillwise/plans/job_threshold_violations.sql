-- Runs whose duration exceeded their job's threshold.
WITH r AS (SELECT run_id, job_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds, status, error_message FROM job_runs), th(job_name, threshold) AS (VALUES ('init_contract_data', 300.0), ('add_future_months', 180.0), ('collect_time_data', 600.0),
  ('data_integrity_check', 1800.0), ('partition_management', 600.0), ('daily_statistics', 900.0),
  ('compression_policy', 3600.0), ('data_sync', 1800.0))
SELECT run_id, job_name, start_time, duration_seconds, threshold, duration_seconds - threshold AS exceeded_by
FROM r JOIN th USING (job_name) WHERE duration_seconds > threshold
