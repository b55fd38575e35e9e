-- 5-minute snapshots rolled up to hourly snapshots: the earliest snapshot of each hour, whole.
WITH s AS (
    SELECT 'open_interest' AS feed, symbol, "timestamp", sumopeninterest, sumopeninterestvalue,
           cmccirculatingsupply, NULL::DOUBLE AS longaccount, NULL::DOUBLE AS longshortratio,
           NULL::DOUBLE AS shortaccount
    FROM open_interest WHERE period = '5m'
    UNION ALL SELECT 'global_ls_account_ratio', symbol, "timestamp", NULL, NULL, NULL, longaccount, longshortratio,
           shortaccount FROM global_ls_account_ratio WHERE period = '5m'
    UNION ALL SELECT 'top_ls_account_ratio', symbol, "timestamp", NULL, NULL, NULL, longaccount, longshortratio,
           shortaccount FROM top_ls_account_ratio WHERE period = '5m'
    UNION ALL SELECT 'top_ls_position_ratio', symbol, "timestamp", NULL, NULL, NULL, longaccount, longshortratio,
           shortaccount FROM top_ls_position_ratio WHERE period = '5m'
)
SELECT feed, symbol, '1h' AS period, "timestamp", sumopeninterest, sumopeninterestvalue, cmccirculatingsupply,
       longaccount, longshortratio, shortaccount
FROM (
    SELECT * EXCLUDE ("timestamp"), "timestamp" - "timestamp" % 3600000 AS "timestamp",
           row_number() OVER (PARTITION BY feed, symbol, "timestamp" - "timestamp" % 3600000 ORDER BY "timestamp") AS rn
    FROM s
) WHERE rn = 1
