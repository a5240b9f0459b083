-- Portfolio summary per account with cash and net liquidation.
WITH p AS (
  SELECT * FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), v AS (
  SELECT account_id, tag, currency, TRY_CAST(trim(value) AS DOUBLE) AS num
  FROM account_values
  QUALIFY row_number() OVER (PARTITION BY account_id, tag ORDER BY updated_at DESC) = 1
), a AS (
  SELECT account_id, count(*) FILTER (WHERE position <> 0) AS open_positions,
         sum(coalesce(market_value, 0)) AS mv, sum(coalesce(unrealized_pnl, 0)) AS un, sum(coalesce(realized_pnl, 0)) AS re
  FROM p GROUP BY 1
), ids AS (SELECT account_id FROM position_snapshots UNION SELECT account_id FROM account_values)
SELECT ids.account_id, CAST(coalesce(a.open_positions, 0) AS BIGINT) AS open_positions,
       CAST(coalesce(a.mv, 0) AS DOUBLE) AS market_value, CAST(coalesce(a.un, 0) AS DOUBLE) AS unrealized,
       CAST(coalesce(a.re, 0) AS DOUBLE) AS realized,
       coalesce((SELECT num FROM v WHERE v.account_id = ids.account_id AND tag = 'NetLiquidation'), 0.0) AS net_liquidation,
       coalesce((SELECT num FROM v WHERE v.account_id = ids.account_id AND tag = 'TotalCashValue'), 0.0) AS total_cash
FROM ids LEFT JOIN a USING (account_id)
