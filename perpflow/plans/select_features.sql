-- Every input row of the feature matrix as (feed, symbol, hour, value), repeats kept.
SELECT 'klines' AS feed, symbol, open_time - open_time % 3600000 AS ts, close AS value FROM klines WHERE period = '1h'
UNION ALL SELECT 'index_price_klines', symbol, open_time - open_time % 3600000, close FROM index_price_klines WHERE period = '1h'
UNION ALL SELECT 'open_interest', symbol, "timestamp" - "timestamp" % 3600000, sumopeninterest FROM open_interest WHERE period = '1h'
UNION ALL SELECT 'global_ls_account_ratio', symbol, "timestamp" - "timestamp" % 3600000, longshortratio FROM global_ls_account_ratio WHERE period = '1h'
UNION ALL SELECT 'top_ls_account_ratio', symbol, "timestamp" - "timestamp" % 3600000, longshortratio FROM top_ls_account_ratio WHERE period = '1h'
UNION ALL SELECT 'top_ls_position_ratio', symbol, "timestamp" - "timestamp" % 3600000, longshortratio FROM top_ls_position_ratio WHERE period = '1h'
UNION ALL SELECT 'funding_rate', symbol, fundingtime - fundingtime % 3600000, fundingrate FROM funding_rate
