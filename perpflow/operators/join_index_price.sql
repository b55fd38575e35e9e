-- Hourly candles with one feature of index_price_klines; hours present in both only.
SELECT k.symbol, k.open_time - k.open_time % 3600000 AS ts, k.close, o.index_close
FROM klines k
JOIN (SELECT symbol, "open_time" - "open_time" % 3600000 AS ts, close AS index_close FROM index_price_klines WHERE period = '1h') o
  ON o.symbol = k.symbol AND o.ts = k.open_time - k.open_time % 3600000
WHERE k.period = '1h'
