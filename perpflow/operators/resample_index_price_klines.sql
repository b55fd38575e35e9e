-- 5-minute index candles rolled up to hourly index candles.
SELECT h AS open_time,
       arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
       h + 3599999 AS close_time, '1h' AS period, symbol
FROM (SELECT *, open_time - open_time % 3600000 AS h FROM index_price_klines WHERE period = '5m')
GROUP BY symbol, h
