-- Non-zero latest positions in the live shape.
SELECT account_id, con_id, symbol, CAST(position AS DOUBLE) AS quantity, CAST(avg_cost AS DOUBLE) AS avg_cost, market_price,
  CAST(market_value AS DOUBLE) AS market_value, CAST(unrealized_pnl AS DOUBLE) AS unrealized_pnl, CAST(realized_pnl AS DOUBLE) AS realized_pnl, exchange
FROM position_snapshots
QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC, symbol DESC, position DESC, avg_cost DESC, market_price DESC) = 1
  AND position <> 0
