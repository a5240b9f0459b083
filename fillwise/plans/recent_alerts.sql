-- Fifty newest alerts.
WITH m AS (
  SELECT msg_id, channel, payload, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM bus_messages
  QUALIFY row_number() OVER (PARTITION BY msg_id, channel ORDER BY received_at, payload) = 1
), a AS (
  SELECT msg_id, json_extract_string(obj, '$.alert_type') AS alert_type,
    coalesce(upper(json_extract_string(obj, '$.severity')), 'INFO') AS severity,
    json_extract_string(obj, '$.symbol') AS symbol, json_extract_string(obj, '$.message') AS message, received_at
  FROM m WHERE channel = 'alert_events' AND obj IS NOT NULL
), k AS (SELECT *, row_number() OVER (ORDER BY received_at DESC, msg_id DESC) AS rk FROM a)
SELECT CAST(rk AS INTEGER) AS rank, msg_id, alert_type, severity, symbol, message, received_at FROM k WHERE rk <= 50
