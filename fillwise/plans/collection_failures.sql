-- Contracts and days whose latest collection attempt did not succeed.
SELECT con_id, target_date, arg_max(symbol, (attempted_at, attempt_id)) AS symbol,
  arg_max(status, (attempted_at, attempt_id)) AS status, count(*) AS attempts,
  arg_max(error_message, (attempted_at, attempt_id)) FILTER (WHERE error_message IS NOT NULL) AS error,
  max(attempted_at) AS last_attempt
FROM collection_attempts GROUP BY con_id, target_date
HAVING arg_max(status, (attempted_at, attempt_id)) <> 'success'
