-- Keyset pages of 1500 candles per series, plus a final empty page when the count divides evenly.
WITH r AS (
    SELECT symbol, period, open_time,
           (row_number() OVER (PARTITION BY symbol, period ORDER BY open_time) - 1) // 1500 AS page_no
    FROM klines
),
pages AS (
    SELECT symbol, period, page_no::INT AS page_no, count(*) AS rows, min(open_time) AS first_time,
           max(open_time) AS last_time, max(open_time) + 1 AS next_cursor
    FROM r GROUP BY ALL
),
totals AS (SELECT symbol, period, count(*) AS n FROM klines GROUP BY ALL)
SELECT * FROM pages
UNION ALL
SELECT symbol, period, (n // 1500)::INT, 0, NULL, NULL, NULL FROM totals WHERE n % 1500 = 0
