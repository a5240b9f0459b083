-- Keys occurring more than once in fills, order updates and bars.
SELECT 'execution' AS kind, exec_id AS dup_key, CAST(count(*) AS BIGINT) AS cnt FROM executions GROUP BY exec_id HAVING count(*) > 1
UNION ALL
SELECT 'order', CAST(order_id AS VARCHAR) || '|' || strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%f'), CAST(count(*) AS BIGINT)
FROM order_updates GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'bar', CAST(con_id AS VARCHAR) || '|' || bar_size || '|' || strftime(timezone('UTC', bar_time), '%Y-%m-%dT%H:%M:%S.%f'), CAST(count(*) AS BIGINT)
FROM bar_history GROUP BY 2 HAVING count(*) > 1
