-- Hourly candles with one feature of global_ls_account_ratio; hours present in both only.
SELECT k.symbol, k.open_time - k.open_time % 3600000 AS ts, k.close, o.global_ls_acc_ratio
FROM klines k
JOIN (SELECT symbol, "timestamp" - "timestamp" % 3600000 AS ts, longshortratio AS global_ls_acc_ratio FROM global_ls_account_ratio WHERE period = '1h') o
  ON o.symbol = k.symbol AND o.ts = k.open_time - k.open_time % 3600000
WHERE k.period = '1h'
