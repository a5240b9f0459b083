-- The hundred newest trade and alert messages (first deliveries) with their event type.
WITH m AS (
  SELECT msg_id, channel, payload, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM bus_messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, channel, payload) = 1
), e AS (
  SELECT msg_id, channel, coalesce(json_extract_string(obj, '$.event_type'), 'unknown') AS event_type, received_at
  FROM m WHERE channel IN ('trade_events', 'alert_events')
)
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, msg_id DESC) AS INTEGER) AS rank, msg_id, channel, event_type, received_at
FROM e ORDER BY received_at DESC, msg_id DESC LIMIT 100
