-- Downloaded bars stamped with their contract (nulls for unknown contracts).
SELECT b.con_id, b.symbol, b.exchange, b.bar_size, timezone('UTC', b.bar_time) AS bar_time, b.open, b.high, b.low, b.close, b.volume,
  b.bar_count, b.wap, timezone('UTC', b.downloaded_at) AS downloaded_at, c.symbol AS contract_symbol, c.exchange AS contract_exchange,
  c.sec_type, c.currency
FROM bar_history b LEFT JOIN contracts c USING (con_id)
