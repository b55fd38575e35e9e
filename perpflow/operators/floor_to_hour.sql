-- Funding settlement times truncated to their hour, with the drift in ms.
SELECT symbol, fundingtime, fundingtime - fundingtime % 3600000 AS ts, fundingtime % 3600000 AS drift_ms
FROM funding_rate
