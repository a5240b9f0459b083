WITH fills AS (
  SELECT order_id, sum(executed_qty) AS executed FROM (
    SELECT * FROM executions
    QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, order_id DESC NULLS LAST) = 1
  ) WHERE order_id IS NOT NULL GROUP BY order_id
), history AS (SELECT order_id, max(filled_qty) AS reported FROM order_updates GROUP BY order_id)
SELECT coalesce(h.order_id, f.order_id) AS order_id,
       CASE WHEN h.order_id IS NULL THEN 'no_history' WHEN f.order_id IS NULL THEN 'no_fills' ELSE 'quantity' END AS issue,
       h.reported::DOUBLE AS reported, f.executed::DOUBLE AS executed,
       (coalesce(f.executed, 0) - coalesce(h.reported, 0))::DOUBLE AS difference
FROM history h FULL JOIN fills f ON h.order_id = f.order_id
WHERE coalesce(f.executed, 0) <> coalesce(h.reported, 0)
