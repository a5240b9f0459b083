-- Daily connection quality from reconnections.
WITH m AS (
  SELECT msg_id, channel, payload, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM bus_messages
  QUALIFY row_number() OVER (PARTITION BY msg_id, channel ORDER BY received_at, payload) = 1
), c AS (
  SELECT msg_id, received_at, json_extract_string(obj, '$.event') AS event FROM m
  WHERE channel = 'connection_events' AND obj IS NOT NULL
), a AS (
  SELECT CAST(received_at AS DATE) AS msg_date,
    count(*) FILTER (WHERE event IN ('CONNECTION_RESTORED', 'CONNECTED')) AS reconnects,
    arg_max(event, (received_at, msg_id)) AS last_event
  FROM c GROUP BY 1
)
SELECT msg_date, CAST(reconnects AS BIGINT) AS reconnects,
  CASE WHEN reconnects = 0 THEN 'excellent' WHEN reconnects < 5 THEN 'good' WHEN reconnects < 10 THEN 'fair' ELSE 'poor' END AS quality,
  coalesce(last_event IN ('CONNECTED', 'CONNECTION_RESTORED'), false) AS connected_at_end
FROM a
