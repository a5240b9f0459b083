-- Latest account tags as one wide row per account; missing or unparsable values are 0.
WITH v AS (
  SELECT account_id, tag, currency, TRY_CAST(trim(value) AS DOUBLE) AS num
  FROM account_values
  QUALIFY row_number() OVER (PARTITION BY account_id, tag ORDER BY updated_at DESC) = 1
)
SELECT account_id,
  coalesce(max(num) FILTER (WHERE tag = 'NetLiquidation'), 0.0) AS net_liquidation,
  coalesce(max(num) FILTER (WHERE tag = 'TotalCashValue'), 0.0) AS total_cash,
  coalesce(max(num) FILTER (WHERE tag = 'BuyingPower'), 0.0) AS buying_power,
  coalesce(max(num) FILTER (WHERE tag = 'EquityWithLoanValue'), 0.0) AS equity_with_loan,
  coalesce(max(num) FILTER (WHERE tag = 'GrossPositionValue'), 0.0) AS gross_position_value,
  coalesce(max(num) FILTER (WHERE tag = 'MaintMarginReq'), 0.0) AS maint_margin,
  coalesce(max(num) FILTER (WHERE tag = 'AvailableFunds'), 0.0) AS available_funds,
  coalesce(max(num) FILTER (WHERE tag = 'RealizedPnL'), 0.0) AS realized_pnl,
  coalesce(max(num) FILTER (WHERE tag = 'UnrealizedPnL'), 0.0) AS unrealized_pnl,
  CASE WHEN max(currency) FILTER (WHERE tag = 'NetLiquidation') IS NULL
         OR max(currency) FILTER (WHERE tag = 'NetLiquidation') = 'BASE' THEN 'USD'
       ELSE max(currency) FILTER (WHERE tag = 'NetLiquidation') END AS currency
FROM v GROUP BY account_id
