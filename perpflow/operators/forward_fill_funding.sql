-- Hourly candles with the last known funding rate carried forward per symbol.
WITH j AS (
    SELECT k.symbol, k.open_time - k.open_time % 3600000 AS ts, f.raw_funding
    FROM klines k
    LEFT JOIN (
        SELECT symbol, fundingtime - fundingtime % 3600000 AS ts,
               arg_max(fundingrate, fundingtime) FILTER (WHERE fundingrate IS NOT NULL) AS raw_funding
        FROM funding_rate GROUP BY 1, 2
    ) f ON f.symbol = k.symbol AND f.ts = k.open_time - k.open_time % 3600000
    WHERE k.period = '1h'
)
SELECT symbol, ts, raw_funding,
       last_value(raw_funding IGNORE NULLS) OVER (
           PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS funding_rate
FROM j
