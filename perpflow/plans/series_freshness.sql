-- Lag of each current mark behind 2024-07-01; derivatives over 30 days behind are unrecoverable.
WITH m AS (
    SELECT symbol, endpoint, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks GROUP BY ALL
)
SELECT symbol, endpoint, period, mark, 1719792000000 - mark AS lag_ms,
       endpoint IN ('openInterestHist', 'globalLongShortAccountRatio', 'topLongShortAccountRatio',
                    'topLongShortPositionRatio') AND 1719792000000 - mark > 2592000000 AS unrecoverable
FROM m
