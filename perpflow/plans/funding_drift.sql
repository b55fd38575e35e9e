-- Per symbol: how late funding settlements land after their hour.
SELECT symbol, count(*) AS settlements, min(fundingtime) AS first_time, max(fundingtime) AS last_time,
       min(fundingtime % 3600000) AS min_drift_ms, max(fundingtime % 3600000) AS max_drift_ms,
       avg(fundingtime % 3600000) AS mean_drift_ms,
       count(*) FILTER (WHERE fundingtime % 3600000 > 5) AS late_settlements
FROM funding_rate GROUP BY symbol
