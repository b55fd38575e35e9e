-- Per stored periodic series: rows, first and last time, expected and missing periods.
WITH t AS (
    SELECT 'klines' AS feed, symbol, period, open_time AS t FROM klines
    UNION ALL SELECT 'index_price_klines', symbol, period, open_time FROM index_price_klines
    UNION ALL SELECT 'open_interest', symbol, period, "timestamp" FROM open_interest
    UNION ALL SELECT 'global_ls_account_ratio', symbol, period, "timestamp" FROM global_ls_account_ratio
    UNION ALL SELECT 'top_ls_account_ratio', symbol, period, "timestamp" FROM top_ls_account_ratio
    UNION ALL SELECT 'top_ls_position_ratio', symbol, period, "timestamp" FROM top_ls_position_ratio
),
a AS (
    SELECT feed, symbol, period, count(*) AS rows, min(t) AS first_time, max(t) AS last_time,
           CASE period WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000
                       WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 END AS step
    FROM t GROUP BY ALL
)
SELECT feed, symbol, period, rows, first_time, last_time,
       (last_time - first_time) // step + 1 AS expected, (last_time - first_time) // step + 1 - rows AS missing
FROM a
