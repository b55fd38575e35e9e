-- The funding_rate table after an incremental load of landed fundingRate pages.
WITH p AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages WHERE endpoint = 'fundingRate'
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
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."fundingTime"'), '') AS BIGINT) AS fundingtime,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."fundingRate"'), '') AS DOUBLE) AS fundingrate,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."markPrice"'), '') AS DOUBLE) AS markprice
    FROM e
),
marks AS (
    SELECT symbol, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks WHERE endpoint = 'fundingRate' GROUP BY symbol, period
),
new AS (
    SELECT d.* FROM d LEFT JOIN marks m ON m.symbol = d.symbol AND m.period IS NOT DISTINCT FROM d.period
    WHERE (m.mark IS NULL OR d."fundingtime" > m.mark)
    QUALIFY row_number() OVER (PARTITION BY d.symbol, d.period, d."fundingtime"
                               ORDER BY d.batch_id DESC, d.page_no DESC, d.pos DESC) = 1
)
SELECT "fundingtime", "fundingrate", "markprice", "symbol" FROM funding_rate s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.symbol = s.symbol AND n."fundingtime" = s."fundingtime")
UNION ALL
SELECT "fundingtime", "fundingrate", "markprice", "symbol" FROM new
