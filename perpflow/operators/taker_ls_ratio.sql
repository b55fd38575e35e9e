-- Taker buy over taker sell volume per candle, 4 places, NULL on a zero denominator.
SELECT symbol, period, open_time,
       round(taker_buy_base / nullif(volume - taker_buy_base, 0) * 1e4) / 1e4 + 0.0 AS taker_ls_ratio
FROM klines
