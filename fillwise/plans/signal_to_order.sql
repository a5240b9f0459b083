-- Order intents from each contract's last hourly cross signal and each account's latest position.
WITH h AS (
  SELECT con_id, date_trunc('hour', timezone('UTC', ts)) AS bar_time, arg_max(price, (ts, received_at, price)) AS close
  FROM price_ticks WHERE price > 0 GROUP BY 1, 2
), s AS (
  SELECT *,
    CASE WHEN count(close) OVER w10 = 10 THEN sum(CAST(close AS DECIMAL(18,8))) OVER w10 * 20 END AS fs,
    CASE WHEN count(close) OVER w20 = 20 THEN sum(CAST(close AS DECIMAL(18,8))) OVER w20 * 10 END AS ss
  FROM h
  WINDOW w10 AS (PARTITION BY con_id ORDER BY bar_time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY con_id ORDER BY bar_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), last AS (
  SELECT con_id, CASE WHEN coalesce(fs > ss, false) THEN 'buy' WHEN coalesce(fs < ss, false) THEN 'sell' ELSE 'hold' END AS signal
  FROM s QUALIFY row_number() OVER (PARTITION BY con_id ORDER BY bar_time DESC) = 1
), p AS (
  SELECT account_id, con_id, CAST(position AS DOUBLE) AS p FROM position_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, con_id ORDER BY updated_at DESC) = 1
), o AS (
  SELECT p.account_id, p.con_id,
    CASE WHEN signal = 'buy' AND p <= 0 THEN 'BUY' WHEN signal = 'sell' AND p >= 0 THEN 'SELL' END AS action,
    CASE WHEN signal = 'buy' AND p < 0 THEN abs(p) + 1 WHEN signal = 'buy' AND p = 0 THEN 1.0
         WHEN signal = 'sell' AND p > 0 THEN p + 1 WHEN signal = 'sell' AND p = 0 THEN 1.0 END AS quantity,
    signal AS reason
  FROM p JOIN last USING (con_id)
)
SELECT account_id, con_id, action, CAST(quantity AS DOUBLE) AS quantity, reason FROM o WHERE action IS NOT NULL
