-- Connection outages: a run of losses up to the first later restoration.
WITH m AS (
  SELECT msg_id, channel, payload, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM bus_messages
  QUALIFY row_number() OVER (PARTITION BY msg_id, channel ORDER BY received_at, payload) = 1
), c AS (
  SELECT msg_id, received_at, json_extract_string(obj, '$.event') AS event FROM m
  WHERE channel = 'connection_events' AND obj IS NOT NULL
), g AS (
  SELECT *, coalesce(sum(CASE WHEN event IN ('CONNECTION_RESTORED', 'CONNECTED') THEN 1 ELSE 0 END)
            OVER (ORDER BY received_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS grp
  FROM c
), l AS (
  SELECT grp, arg_min(msg_id, (received_at, msg_id)) AS lost_msg_id, min(received_at) AS lost_at
  FROM g WHERE event IN ('CONNECTION_LOST', 'DISCONNECTED') GROUP BY grp
), r AS (
  SELECT grp, received_at AS restored_at FROM g WHERE event IN ('CONNECTION_RESTORED', 'CONNECTED')
)
SELECT lost_msg_id, lost_at, restored_at, (epoch_us(restored_at) - epoch_us(lost_at)) / 1e6 AS downtime_seconds
FROM l LEFT JOIN r USING (grp)
