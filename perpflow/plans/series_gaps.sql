-- Every pair of consecutive rows of a stored periodic series more than one step apart.
WITH t AS (
    SELECT 'klines' AS feed, symbol, period, open_time AS t FROM klines
    UNION ALL SELECT 'index_price_klines', symbol, period, open_time FROM index_price_klines
    UNION ALL SELECT 'open_interest', symbol, period, "timestamp" FROM open_interest
    UNION ALL SELECT 'global_ls_account_ratio', symbol, period, "timestamp" FROM global_ls_account_ratio
    UNION ALL SELECT 'top_ls_account_ratio', symbol, period, "timestamp" FROM top_ls_account_ratio
    UNION ALL SELECT 'top_ls_position_ratio', symbol, period, "timestamp" FROM top_ls_position_ratio
),
p AS (
    SELECT *, lag(t) OVER (PARTITION BY feed, symbol, period ORDER BY t) AS prev,
           CASE period WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000
                       WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 END AS step
    FROM t
)
SELECT feed, symbol, period, prev + step AS gap_start, t - step AS gap_end, (t - prev) // step - 1 AS missing_steps
FROM p WHERE t - prev > step
