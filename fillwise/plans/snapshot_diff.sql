-- Added, removed and modified position fields between the snapshot before 2024-06-20 and the latest.
WITH s AS (
  SELECT account_id, con_id, symbol, position, avg_cost, market_price, timezone('UTC', updated_at) AS updated_at FROM position_snapshots
), o AS (
  SELECT * FROM s WHERE updated_at < TIMESTAMP '2024-06-20 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC, symbol DESC, position DESC, avg_cost DESC, market_price DESC) = 1
), n AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC, symbol DESC, position DESC, avg_cost DESC, market_price DESC) = 1
)
SELECT n.account_id, n.con_id, 'added' AS change, NULL AS field, NULL AS old_value, NULL AS new_value
FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.account_id = n.account_id AND o.con_id = n.con_id)
UNION ALL
SELECT o.account_id, o.con_id, 'removed', NULL, NULL, NULL
FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE o.account_id = n.account_id AND o.con_id = n.con_id)
UNION ALL
SELECT o.account_id, o.con_id, 'modified', f.field, f.old_value, f.new_value
FROM o JOIN n USING (account_id, con_id),
LATERAL (VALUES
  ('position', CAST(o.position AS VARCHAR), CAST(n.position AS VARCHAR), o.position IS DISTINCT FROM n.position),
  ('avg_cost', CAST(o.avg_cost AS VARCHAR), CAST(n.avg_cost AS VARCHAR), o.avg_cost IS DISTINCT FROM n.avg_cost),
  ('market_price', rtrim(rtrim(CAST(CAST(o.market_price AS DECIMAL(38,10)) AS VARCHAR), '0'), '.'),
                   rtrim(rtrim(CAST(CAST(n.market_price AS DECIMAL(38,10)) AS VARCHAR), '0'), '.'),
   o.market_price IS DISTINCT FROM n.market_price)
) AS f(field, old_value, new_value, diff)
WHERE f.diff
