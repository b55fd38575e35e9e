-- Stored klines of the enumerated symbols only.
SELECT open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, taker_buy_base, taker_buy_quote, period, symbol FROM klines WHERE symbol IN ('QZXUSDT', 'ABSENTUSDT')
