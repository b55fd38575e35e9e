-- Per series-batch and wire field: bigint, double or string, by whether every non-empty value parses.
WITH p AS (
    SELECT * FROM feed_pages WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
e AS (SELECT symbol, endpoint, period, batch_id, body, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p),
el AS (SELECT symbol, endpoint, period, batch_id, json_extract(body, '$[' || pos || ']') AS elem FROM e),
kv AS (
    SELECT symbol, endpoint, period, batch_id, k AS field, json_extract_string(elem, '$."' || k || '"') AS value
    FROM (SELECT *, unnest(json_keys(elem)) AS k FROM el WHERE json_type(elem) = 'OBJECT')
    UNION ALL
    SELECT symbol, endpoint, period, batch_id, i::VARCHAR AS field, json_extract_string(elem, '$[' || i || ']') AS value
    FROM (SELECT *, unnest(range(json_array_length(elem)::BIGINT)) AS i FROM el WHERE json_type(elem) = 'ARRAY')
),
a AS (
    SELECT symbol, endpoint, period, batch_id, field,
           count(value) FILTER (WHERE value <> '') AS n,
           bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
               FILTER (WHERE value <> '') AS all_int,
           bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
               FILTER (WHERE value <> '') AS all_num
    FROM kv GROUP BY ALL
)
SELECT symbol, endpoint, period, batch_id, field,
       CASE WHEN n = 0 THEN 'string' WHEN all_int THEN 'bigint' WHEN all_num THEN 'double' ELSE 'string' END AS inferred,
       n AS "values"
FROM a
