-- 5-minute candles rolled up to hourly candles.
SELECT h AS open_time,
       arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, h + 3599999 AS close_time, sum(quote_volume) AS quote_volume,
       sum(num_trades)::BIGINT AS num_trades, sum(taker_buy_base) AS taker_buy_base,
       sum(taker_buy_quote) AS taker_buy_quote, '1h' AS period, symbol
FROM (SELECT *, open_time - open_time % 3600000 AS h FROM klines WHERE period = '5m')
GROUP BY symbol, h
