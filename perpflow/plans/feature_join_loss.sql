-- Per symbol, hourly candles surviving each successive inner join, and funding settlements lost.
WITH k AS (SELECT DISTINCT symbol, open_time - open_time % 3600000 AS ts FROM klines WHERE period = '1h'),
i AS (SELECT DISTINCT symbol, open_time - open_time % 3600000 AS ts FROM index_price_klines WHERE period = '1h'),
oi AS (SELECT DISTINCT symbol, "timestamp" - "timestamp" % 3600000 AS ts FROM open_interest WHERE period = '1h'),
g AS (SELECT DISTINCT symbol, "timestamp" - "timestamp" % 3600000 AS ts FROM global_ls_account_ratio WHERE period = '1h'),
ta AS (SELECT DISTINCT symbol, "timestamp" - "timestamp" % 3600000 AS ts FROM top_ls_account_ratio WHERE period = '1h'),
tp AS (SELECT DISTINCT symbol, "timestamp" - "timestamp" % 3600000 AS ts FROM top_ls_position_ratio WHERE period = '1h'),
s1 AS (SELECT * FROM k SEMI JOIN i USING (symbol, ts)),
s2 AS (SELECT * FROM s1 SEMI JOIN oi USING (symbol, ts)),
s3 AS (SELECT * FROM s2 SEMI JOIN g USING (symbol, ts)),
s4 AS (SELECT * FROM s3 SEMI JOIN ta USING (symbol, ts)),
s5 AS (SELECT * FROM s4 SEMI JOIN tp USING (symbol, ts)),
fr AS (SELECT symbol, fundingtime - fundingtime % 3600000 AS ts FROM funding_rate)
SELECT symbol,
       (SELECT count(*) FROM k WHERE k.symbol = syms.symbol) AS klines_hours,
       (SELECT count(*) FROM s1 WHERE s1.symbol = syms.symbol) AS after_index,
       (SELECT count(*) FROM s2 WHERE s2.symbol = syms.symbol) AS after_open_interest,
       (SELECT count(*) FROM s3 WHERE s3.symbol = syms.symbol) AS after_global,
       (SELECT count(*) FROM s4 WHERE s4.symbol = syms.symbol) AS after_top_account,
       (SELECT count(*) FROM s5 WHERE s5.symbol = syms.symbol) AS after_top_position,
       (SELECT count(*) FROM fr WHERE fr.symbol = syms.symbol) AS settlements,
       (SELECT count(*) FROM fr WHERE fr.symbol = syms.symbol
            AND NOT EXISTS (SELECT 1 FROM s5 WHERE s5.symbol = fr.symbol AND s5.ts = fr.ts)) AS settlements_lost
FROM (SELECT DISTINCT symbol FROM k) syms
