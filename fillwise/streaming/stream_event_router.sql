-- Route of every first-delivered bus message, with severity for alerts.
WITH m AS (
  SELECT msg_id, channel, payload, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM bus_messages
), k AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, channel, payload) = 1
), f AS (
  SELECT *, json_extract_string(obj, '$.event_type') AS et, json_extract_string(obj, '$.event') AS ev,
    json_extract_string(obj, '$.status') AS st, json_extract_string(obj, '$.severity') AS sv FROM k
)
SELECT msg_id, channel,
  CASE WHEN obj IS NULL THEN 'malformed'
       WHEN channel = 'trade_events' AND et = 'ORDER_FILLED' THEN 'order_filled'
       WHEN channel = 'trade_events' AND et = 'POSITION_CLOSED' THEN 'position_closed'
       WHEN channel = 'trade_events' AND et = 'TRADE_ERROR' THEN 'trade_error'
       WHEN channel = 'connection_events' AND ev IN ('CONNECTED', 'DISCONNECTED', 'CONNECTION_LOST') THEN lower(ev)
       WHEN channel = 'connection_events' THEN 'connection_other'
       WHEN channel = 'alert_events' THEN 'alert'
       WHEN channel = 'batch_events' AND st IN ('STARTED', 'COMPLETED', 'FAILED') THEN 'batch_' || lower(st)
       WHEN channel = 'system_events' AND et = 'SHUTDOWN' THEN 'shutdown'
       WHEN channel = 'system_events' AND et = 'MAINTENANCE' THEN 'maintenance'
       ELSE 'ignored' END AS route,
  CASE WHEN channel = 'alert_events' AND obj IS NOT NULL THEN coalesce(upper(sv), 'INFO') END AS severity,
  received_at
FROM f
