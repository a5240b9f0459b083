-- Download windows per futures contract and bar size, walking back from 2024-06-29 to 2024-01-02.
WITH s(bar_size, span) AS (VALUES ('1 min', 7), ('5 mins', 30), ('1 hour', 30), ('1 day', 365)),
c AS (SELECT con_id, symbol, bar_size, span FROM contracts, s WHERE sec_type = 'FUT'),
w AS (
  SELECT *, unnest(generate_series(1, CAST(ceil(179.0 / span) AS BIGINT))) AS window_no FROM c
)
SELECT con_id, symbol, bar_size, CAST(window_no AS INTEGER) AS window_no,
  greatest(TIMESTAMP '2024-01-02 00:00:00', TIMESTAMP '2024-06-29 00:00:00' - to_days(CAST(span * window_no AS INTEGER))) AS window_start,
  TIMESTAMP '2024-06-29 00:00:00' - to_days(CAST(span * (window_no - 1) AS INTEGER)) AS window_end
FROM w
