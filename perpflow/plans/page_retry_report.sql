WITH p AS (
  SELECT DISTINCT page_id, batch_id, symbol, endpoint, coalesce(period, '-') AS period, status, fetched_at,
    status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good,
    status IN (418, 429) OR status BETWEEN 500 AND 599 AS passing
  FROM feed_pages
), b AS (
  SELECT batch_id, symbol, endpoint, period, bool_and(good) AS good, min(fetched_at) AS first_at,
    count(*) FILTER (WHERE passing) AS failures,
    arg_max(status, (fetched_at, page_id)) FILTER (WHERE passing) AS status,
    max(fetched_at) FILTER (WHERE passing) AS failed_at
  FROM p GROUP BY ALL
), n AS (
  SELECT f.batch_id, f.symbol, f.endpoint, f.period, arg_min(g.batch_id, (g.first_at, g.batch_id)) AS next_batch, min(g.first_at) AS next_at
  FROM b f JOIN b g USING (symbol, endpoint, period)
  WHERE f.failures > 0 AND g.good AND g.first_at > f.failed_at GROUP BY ALL
)
SELECT batch_id, symbol, endpoint, nullif(period, '-') AS period, failures, status, failed_at,
  coalesce(ok, false) AS recovered, CASE WHEN ok THEN next_batch END AS recovered_by,
  CASE WHEN ok THEN (epoch_us(next_at) - epoch_us(failed_at)) // 1000 END AS recovery_ms
FROM (
  SELECT b.*, next_batch, next_at, next_at IS NOT NULL
    AND (endpoint IN ('klines', 'indexPriceKlines', 'fundingRate') OR next_at <= failed_at + INTERVAL 30 DAY) AS ok
  FROM b LEFT JOIN n USING (batch_id, symbol, endpoint, period) WHERE failures > 0
)
