-- The newest 500 rows of each stored derivatives series.
SELECT feed, symbol, period, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, symbol, period ORDER BY "timestamp" DESC) AS rn FROM (
        SELECT 'open_interest' AS feed, symbol, period, "timestamp" FROM open_interest
        UNION ALL SELECT 'global_ls_account_ratio', symbol, period, "timestamp" FROM global_ls_account_ratio
        UNION ALL SELECT 'top_ls_account_ratio', symbol, period, "timestamp" FROM top_ls_account_ratio
        UNION ALL SELECT 'top_ls_position_ratio', symbol, period, "timestamp" FROM top_ls_position_ratio
    )
) WHERE rn <= 500
