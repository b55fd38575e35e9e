-- Correlation of the hourly returns of every two symbols over their common hours.
WITH returns AS (
    SELECT k.symbol, k.open_time, k.close / p.close AS r
    FROM klines k
    JOIN klines p ON p.symbol = k.symbol AND p.period = '1h' AND p.open_time = k.open_time - 3600000
    WHERE k.period = '1h' AND isfinite(k.close) AND isfinite(p.close) AND p.close <> 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN round(corr(a.r, b.r), 6) END AS correlation
FROM returns a
JOIN returns b ON a.open_time = b.open_time AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 2
