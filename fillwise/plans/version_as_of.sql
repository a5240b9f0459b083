-- Positions as of 2024-06-20 00:00 UTC: latest snapshot at or before it.
WITH s AS (
  SELECT account_id, con_id, symbol, position, avg_cost, market_price, timezone('UTC', updated_at) AS updated_at FROM position_snapshots
)
SELECT * FROM s WHERE updated_at <= TIMESTAMP '2024-06-20 00:00:00'
QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC, symbol DESC, position DESC, avg_cost DESC, market_price DESC) = 1
