-- New mark per series after a load of all seven feeds: greatest loaded time, never moving back.
WITH d0_p AS (
    SELECT * FROM feed_pages WHERE endpoint = 'openInterestHist' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
d0_e AS (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM d0_p),
d0 AS (
    SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, 'openInterestHist' AS endpoint, period,
           epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS timestamp,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."sumOpenInterest"'), '') AS DOUBLE) AS sumopeninterest,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."sumOpenInterestValue"'), '') AS DOUBLE) AS sumopeninterestvalue,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."CMCCirculatingSupply"'), '') AS DOUBLE) AS cmccirculatingsupply
    FROM d0_e
),
d1_p AS (
    SELECT * FROM feed_pages WHERE endpoint = 'globalLongShortAccountRatio' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
d1_e AS (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM d1_p),
d1 AS (
    SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, 'globalLongShortAccountRatio' AS endpoint, period,
           epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS timestamp,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longAccount"'), '') AS DOUBLE) AS longaccount,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longShortRatio"'), '') AS DOUBLE) AS longshortratio,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."shortAccount"'), '') AS DOUBLE) AS shortaccount
    FROM d1_e
),
d2_p AS (
    SELECT * FROM feed_pages WHERE endpoint = 'topLongShortAccountRatio' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
d2_e AS (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM d2_p),
d2 AS (
    SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, 'topLongShortAccountRatio' AS endpoint, period,
           epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS timestamp,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longAccount"'), '') AS DOUBLE) AS longaccount,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longShortRatio"'), '') AS DOUBLE) AS longshortratio,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."shortAccount"'), '') AS DOUBLE) AS shortaccount
    FROM d2_e
),
d3_p AS (
    SELECT * FROM feed_pages WHERE endpoint = 'topLongShortPositionRatio' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
d3_e AS (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM d3_p),
d3 AS (
    SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, 'topLongShortPositionRatio' AS endpoint, period,
           epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS timestamp,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longAccount"'), '') AS DOUBLE) AS longaccount,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longShortRatio"'), '') AS DOUBLE) AS longshortratio,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."shortAccount"'), '') AS DOUBLE) AS shortaccount
    FROM d3_e
),
d4_p AS (
    SELECT * FROM feed_pages WHERE endpoint = 'fundingRate' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
d4_e AS (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM d4_p),
d4 AS (
    SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, 'fundingRate' AS endpoint, NULL::VARCHAR AS period,
           epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."fundingTime"'), '') AS BIGINT) AS fundingtime,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."fundingRate"'), '') AS DOUBLE) AS fundingrate,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."markPrice"'), '') AS DOUBLE) AS markprice
    FROM d4_e
),
d5_p AS (
    SELECT * FROM feed_pages WHERE endpoint = 'klines' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
d5_e AS (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM d5_p),
d5 AS (
    SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, 'klines' AS endpoint, period,
           epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][0]'), '') AS BIGINT) AS open_time,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][1]'), '') AS DOUBLE) AS open,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][2]'), '') AS DOUBLE) AS high,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][3]'), '') AS DOUBLE) AS low,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][4]'), '') AS DOUBLE) AS close,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][5]'), '') AS DOUBLE) AS volume,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][6]'), '') AS BIGINT) AS close_time,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][7]'), '') AS DOUBLE) AS quote_volume,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][8]'), '') AS BIGINT) AS num_trades,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][9]'), '') AS DOUBLE) AS taker_buy_base,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][10]'), '') AS DOUBLE) AS taker_buy_quote
    FROM d5_e
),
d6_p AS (
    SELECT * FROM feed_pages WHERE endpoint = 'indexPriceKlines' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
d6_e AS (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM d6_p),
d6 AS (
    SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, 'indexPriceKlines' AS endpoint, period,
           epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][0]'), '') AS BIGINT) AS open_time,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][1]'), '') AS DOUBLE) AS open,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][2]'), '') AS DOUBLE) AS high,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][3]'), '') AS DOUBLE) AS low,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][4]'), '') AS DOUBLE) AS close,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][6]'), '') AS BIGINT) AS close_time
    FROM d6_e
),
bad AS (
    SELECT DISTINCT symbol, endpoint, period, batch_id FROM feed_pages WHERE NOT (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
),
marks AS (
    SELECT symbol, endpoint, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks GROUP BY ALL
),
cand AS (
    SELECT symbol, endpoint, period, batch_id, "timestamp" AS time FROM d0 x
        WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.symbol = x.symbol AND b.endpoint = x.endpoint
                          AND b.period IS NOT DISTINCT FROM x.period AND b.batch_id = x.batch_id)
    UNION ALL SELECT symbol, endpoint, period, batch_id, "timestamp" AS time FROM d1 x
        WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.symbol = x.symbol AND b.endpoint = x.endpoint
                          AND b.period IS NOT DISTINCT FROM x.period AND b.batch_id = x.batch_id)
    UNION ALL SELECT symbol, endpoint, period, batch_id, "timestamp" AS time FROM d2 x
        WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.symbol = x.symbol AND b.endpoint = x.endpoint
                          AND b.period IS NOT DISTINCT FROM x.period AND b.batch_id = x.batch_id)
    UNION ALL SELECT symbol, endpoint, period, batch_id, "timestamp" AS time FROM d3 x
        WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.symbol = x.symbol AND b.endpoint = x.endpoint
                          AND b.period IS NOT DISTINCT FROM x.period AND b.batch_id = x.batch_id)
    UNION ALL SELECT symbol, endpoint, period, batch_id, "fundingtime" AS time FROM d4 x
        WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.symbol = x.symbol AND b.endpoint = x.endpoint
                          AND b.period IS NOT DISTINCT FROM x.period AND b.batch_id = x.batch_id)
    UNION ALL SELECT symbol, endpoint, period, batch_id, "open_time" AS time FROM d5 x
        WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.symbol = x.symbol AND b.endpoint = x.endpoint
                          AND b.period IS NOT DISTINCT FROM x.period AND b.batch_id = x.batch_id) AND close_time <= fetched_ms
    UNION ALL SELECT symbol, endpoint, period, batch_id, "open_time" AS time FROM d6 x
        WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.symbol = x.symbol AND b.endpoint = x.endpoint
                          AND b.period IS NOT DISTINCT FROM x.period AND b.batch_id = x.batch_id) AND close_time <= fetched_ms
),
loaded AS (
    SELECT c.symbol, c.endpoint, c.period, max(c.time) AS loaded_max
    FROM cand c LEFT JOIN marks m
      ON m.symbol = c.symbol AND m.endpoint = c.endpoint AND m.period IS NOT DISTINCT FROM c.period
    WHERE m.mark IS NULL OR c.time > m.mark
    GROUP BY ALL
),
adv AS (
    SELECT coalesce(l.symbol, m.symbol) AS symbol, coalesce(l.endpoint, m.endpoint) AS endpoint,
           coalesce(l.period, m.period) AS period, m.mark AS old_mark,
           CASE WHEN m.mark IS NULL THEN l.loaded_max WHEN l.loaded_max IS NULL THEN m.mark
                ELSE greatest(m.mark, l.loaded_max) END AS new_mark
    FROM loaded l FULL JOIN marks m
      ON m.symbol = l.symbol AND m.endpoint = l.endpoint AND m.period IS NOT DISTINCT FROM l.period
)
SELECT symbol, endpoint, period, old_mark, new_mark, new_mark IS DISTINCT FROM old_mark AS advanced FROM adv
