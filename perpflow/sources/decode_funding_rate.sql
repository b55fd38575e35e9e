-- Typed rows of every good fundingRate page, one per array element, repeated pages once.
WITH p AS (
    SELECT * FROM feed_pages
    WHERE endpoint = 'fundingRate' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
e AS (
    SELECT page_id, batch_id, page_no, symbol, period, body, unnest(range(json_array_length(body)::BIGINT)) AS pos
    FROM p
)
SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, NULL::VARCHAR AS period,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."fundingTime"'), '') AS BIGINT) AS fundingtime,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."fundingRate"'), '') AS DOUBLE) AS fundingrate,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."markPrice"'), '') AS DOUBLE) AS markprice
FROM e
