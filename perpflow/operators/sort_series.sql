-- 1-based position of every candle within its series by open time.
SELECT symbol, period, open_time, row_number() OVER (PARTITION BY symbol, period ORDER BY open_time) AS seq
FROM klines
