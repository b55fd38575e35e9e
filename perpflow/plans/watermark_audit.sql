-- Each series' current mark against the greatest stored time of its feed.
WITH m AS (
    SELECT symbol, endpoint, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks GROUP BY ALL
),
s AS (
    SELECT symbol, 'klines' AS endpoint, period, max(open_time) AS stored_max FROM klines GROUP BY ALL
    UNION ALL SELECT symbol, 'indexPriceKlines', period, max(open_time) FROM index_price_klines GROUP BY ALL
    UNION ALL SELECT symbol, 'fundingRate', NULL, max(fundingtime) FROM funding_rate GROUP BY symbol
    UNION ALL SELECT symbol, 'openInterestHist', period, max("timestamp") FROM open_interest GROUP BY ALL
    UNION ALL SELECT symbol, 'globalLongShortAccountRatio', period, max("timestamp") FROM global_ls_account_ratio GROUP BY ALL
    UNION ALL SELECT symbol, 'topLongShortAccountRatio', period, max("timestamp") FROM top_ls_account_ratio GROUP BY ALL
    UNION ALL SELECT symbol, 'topLongShortPositionRatio', period, max("timestamp") FROM top_ls_position_ratio GROUP BY ALL
)
SELECT coalesce(s.symbol, m.symbol) AS symbol, coalesce(s.endpoint, m.endpoint) AS endpoint,
       coalesce(s.period, m.period) AS period, s.stored_max, m.mark,
       CASE WHEN m.mark IS NULL THEN 'missing_mark' WHEN s.stored_max IS NULL THEN 'missing_data'
            WHEN m.mark < s.stored_max THEN 'behind' WHEN m.mark > s.stored_max THEN 'ahead'
            ELSE 'current' END AS state
FROM s FULL JOIN m ON s.symbol = m.symbol AND s.endpoint = m.endpoint AND s.period IS NOT DISTINCT FROM m.period
