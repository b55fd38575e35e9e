-- Premium of the contract close over the index close, 6 places, per matching candle.
SELECT k.symbol, k.period, k.open_time,
       round((k.close - i.close) / nullif(i.close, 0) * 1e6) / 1e6 + 0.0 AS basis_rate
FROM klines k JOIN index_price_klines i USING (symbol, period, open_time)
