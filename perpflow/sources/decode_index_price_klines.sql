-- Typed rows of every good indexPriceKlines page, one per array element, repeated pages once.
WITH p AS (
    SELECT * FROM feed_pages
    WHERE endpoint = 'indexPriceKlines' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
e AS (
    SELECT page_id, batch_id, page_no, symbol, period, body, unnest(range(json_array_length(body)::BIGINT)) AS pos
    FROM p
)
SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, period,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][0]'), '') AS BIGINT) AS open_time,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][1]'), '') AS DOUBLE) AS open,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][2]'), '') AS DOUBLE) AS high,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][3]'), '') AS DOUBLE) AS low,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][4]'), '') AS DOUBLE) AS close,
       TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][6]'), '') AS BIGINT) AS close_time
FROM e
