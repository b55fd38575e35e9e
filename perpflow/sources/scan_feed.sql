-- Stored klines at the 15m period only.
SELECT open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, taker_buy_base, taker_buy_quote, period, symbol FROM klines WHERE period = '15m'
