-- The index_price_klines table after an incremental load of landed indexPriceKlines pages.
WITH p AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages WHERE endpoint = 'indexPriceKlines'
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
bad AS (SELECT DISTINCT symbol, period, batch_id FROM p WHERE NOT good),
e AS (
    SELECT p.*, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p
    WHERE good AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.symbol = p.symbol
                               AND b.period IS NOT DISTINCT FROM p.period AND b.batch_id = p.batch_id)
),
d AS (
    SELECT symbol, period, batch_id, page_no, pos, epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][0]'), '') AS BIGINT) AS open_time,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][1]'), '') AS DOUBLE) AS open,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][2]'), '') AS DOUBLE) AS high,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][3]'), '') AS DOUBLE) AS low,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][4]'), '') AS DOUBLE) AS close,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][6]'), '') AS BIGINT) AS close_time
    FROM e
),
marks AS (
    SELECT symbol, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks WHERE endpoint = 'indexPriceKlines' GROUP BY symbol, period
),
new AS (
    SELECT d.* FROM d LEFT JOIN marks m ON m.symbol = d.symbol AND m.period IS NOT DISTINCT FROM d.period
    WHERE d.close_time <= d.fetched_ms AND (m.mark IS NULL OR d."open_time" > m.mark)
    QUALIFY row_number() OVER (PARTITION BY d.symbol, d.period, d."open_time"
                               ORDER BY d.batch_id DESC, d.page_no DESC, d.pos DESC) = 1
)
SELECT "open_time", "open", "high", "low", "close", "close_time", "period", "symbol" FROM index_price_klines s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.symbol = s.symbol AND n."open_time" = s."open_time" AND n.period = s.period)
UNION ALL
SELECT "open_time", "open", "high", "low", "close", "close_time", "period", "symbol" FROM new
