-- Positions table after syncing the latest non-zero broker positions into the oldest snapshots.
WITH s AS (
  SELECT account_id, con_id, symbol, position, avg_cost, market_price, timezone('UTC', updated_at) AS updated_at FROM position_snapshots
), cur AS (
  SELECT account_id, con_id, symbol, position, avg_cost, market_price, position <> 0 AS is_active, updated_at FROM s
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at, symbol, position, avg_cost, market_price) = 1
), inc AS (
  SELECT account_id, con_id, symbol, position, avg_cost, market_price, true AS is_active, updated_at FROM s WHERE position <> 0
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC, symbol DESC, position DESC, avg_cost DESC, market_price DESC) = 1
)
SELECT * FROM inc
UNION ALL
SELECT * FROM cur WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.account_id = cur.account_id AND inc.con_id = cur.con_id)
