-- Typed rows of every good globalLongShortAccountRatio page, one per array element, repeated pages once.
WITH p AS (
    SELECT * FROM feed_pages
    WHERE endpoint = 'globalLongShortAccountRatio' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
e AS (
    SELECT page_id, batch_id, page_no, symbol, period, body, unnest(range(json_array_length(body)::BIGINT)) AS pos
    FROM p
)
SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, period,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS timestamp,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longAccount"'), '') AS DOUBLE) AS longaccount,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longShortRatio"'), '') AS DOUBLE) AS longshortratio,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."shortAccount"'), '') AS DOUBLE) AS shortaccount
FROM e
