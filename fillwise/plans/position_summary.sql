-- Open positions per account from the latest snapshots.
WITH p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
)
SELECT account_id, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE position > 0) AS BIGINT) AS long,
       CAST(count(*) FILTER (WHERE position < 0) AS BIGINT) AS short,
       CAST(sum(abs(position * avg_cost)) AS DOUBLE) AS gross_cost,
       CAST(sum(coalesce(unrealized_pnl, 0)) AS DOUBLE) AS unrealized,
       CAST(sum(coalesce(realized_pnl, 0)) AS DOUBLE) AS realized
FROM p WHERE position <> 0 GROUP BY account_id
