-- Executions with daily, Monday-start weekly, monthly and yearly keys of their UTC date.
SELECT exec_id, order_id, account_id, con_id, symbol, side, executed_qty, executed_price, commission, realized_pnl, exchange,
  timezone('UTC', time) AS time, timezone('UTC', updated_at) AS updated_at,
  strftime(CAST(timezone('UTC', time) AS DATE), '%Y%m%d') AS day_key,
  strftime(CAST(timezone('UTC', time) AS DATE) - CAST(isodow(CAST(timezone('UTC', time) AS DATE)) - 1 AS INTEGER), '%Y%m%d') AS week_key,
  strftime(CAST(timezone('UTC', time) AS DATE), '%Y%m') AS month_key,
  strftime(CAST(timezone('UTC', time) AS DATE), '%Y') AS year_key
FROM executions
