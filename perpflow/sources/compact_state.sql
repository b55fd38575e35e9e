SELECT symbol, period, endpoint, last_startTime, update_time, update_time_UTC
FROM watermarks
QUALIFY row_number() OVER (
  PARTITION BY symbol, period, endpoint ORDER BY update_time DESC, last_startTime DESC, update_time_UTC DESC
) = 1
