-- Net latest position and average cost per contract symbol and account, zeros when none.
WITH p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), a AS (SELECT account_id, symbol, sum(position) AS position, sum(position * avg_cost) AS cost FROM p GROUP BY 1, 2)
SELECT s.symbol, a.account_id, coalesce(CAST(a.position AS DOUBLE), 0.0) AS position,
  coalesce(CASE WHEN a.position <> 0 THEN CAST(a.cost AS DOUBLE) / CAST(a.position AS DOUBLE) END, 0.0) AS avg_cost
FROM (SELECT DISTINCT symbol FROM contracts) s LEFT JOIN a USING (symbol)
