-- Current mark per series: the state row with the greatest update_time, then last_startTime.
SELECT symbol, endpoint, period,
       arg_max(last_startTime, (update_time, last_startTime)) AS last_start_time,
       max(update_time) AS update_time,
       arg_max(update_time_UTC, (update_time, last_startTime)) AS update_time_utc
FROM watermarks
GROUP BY symbol, endpoint, period
