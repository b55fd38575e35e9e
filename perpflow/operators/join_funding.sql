-- Every hourly candle with the funding settled in its hour, NULL between settlements.
SELECT k.symbol, k.open_time - k.open_time % 3600000 AS ts, k.close, f.raw_funding
FROM klines k
LEFT JOIN (
    SELECT symbol, fundingtime - fundingtime % 3600000 AS ts,
           arg_max(fundingrate, fundingtime) FILTER (WHERE fundingrate IS NOT NULL) AS raw_funding
    FROM funding_rate GROUP BY 1, 2
) f ON f.symbol = k.symbol AND f.ts = k.open_time - k.open_time % 3600000
WHERE k.period = '1h'
