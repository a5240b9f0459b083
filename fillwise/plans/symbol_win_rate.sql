-- Fills, profit and share of winning fills per symbol.
WITH f AS (
  SELECT * FROM executions QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY updated_at DESC, realized_pnl DESC NULLS LAST) = 1
)
SELECT symbol, count(*) AS fills, CAST(coalesce(sum(realized_pnl), 0) AS DOUBLE) AS profit,
  count(*) FILTER (WHERE realized_pnl > 0) / count(*) * 100 AS win_rate, CAST(coalesce(sum(realized_pnl), 0) AS DOUBLE) / count(*) AS avg_profit
FROM f GROUP BY symbol
