-- One collector run over all landed pages: every feed loaded, one summary row per series in scope.
WITH syms AS (
    SELECT DISTINCT batch_id, trim(s) AS symbol, coalesce(period, '1h') AS run_period
    FROM (SELECT batch_id, period, unnest(string_split(symbols, ',')) AS s FROM collector_runs)
    WHERE trim(s) <> ''
),
feeds(endpoint, periodic) AS (
    VALUES ('openInterestHist', true), ('globalLongShortAccountRatio', true), ('topLongShortAccountRatio', true),
           ('topLongShortPositionRatio', true), ('fundingRate', false), ('klines', true), ('indexPriceKlines', true)
),
plan AS (
    SELECT s.batch_id, s.symbol, f.endpoint, CASE WHEN f.periodic THEN s.run_period END AS period
    FROM syms s, feeds f
),
scope AS (SELECT DISTINCT symbol, endpoint, period FROM plan),
p0 AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages WHERE endpoint = 'openInterestHist'
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
bad0 AS (SELECT DISTINCT symbol, period, batch_id FROM p0 WHERE NOT good),
e0 AS (
    SELECT p0.*, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p0
    WHERE good AND NOT EXISTS (SELECT 1 FROM bad0 b WHERE b.symbol = p0.symbol
                               AND b.period IS NOT DISTINCT FROM p0.period AND b.batch_id = p0.batch_id)
),
d0 AS (
    SELECT symbol, period, batch_id, page_no, pos, epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS timestamp,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."sumOpenInterest"'), '') AS DOUBLE) AS sumopeninterest,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."sumOpenInterestValue"'), '') AS DOUBLE) AS sumopeninterestvalue,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."CMCCirculatingSupply"'), '') AS DOUBLE) AS cmccirculatingsupply
    FROM e0
),
marks0 AS (
    SELECT symbol, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks WHERE endpoint = 'openInterestHist' GROUP BY symbol, period
),
new0 AS (
    SELECT d0.* FROM d0 LEFT JOIN marks0 m ON m.symbol = d0.symbol AND m.period IS NOT DISTINCT FROM d0.period
    WHERE (m.mark IS NULL OR d0."timestamp" > m.mark)
    QUALIFY row_number() OVER (PARTITION BY d0.symbol, d0.period, d0."timestamp"
                               ORDER BY d0.batch_id DESC, d0.page_no DESC, d0.pos DESC) = 1
),p1 AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages WHERE endpoint = 'globalLongShortAccountRatio'
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
bad1 AS (SELECT DISTINCT symbol, period, batch_id FROM p1 WHERE NOT good),
e1 AS (
    SELECT p1.*, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p1
    WHERE good AND NOT EXISTS (SELECT 1 FROM bad1 b WHERE b.symbol = p1.symbol
                               AND b.period IS NOT DISTINCT FROM p1.period AND b.batch_id = p1.batch_id)
),
d1 AS (
    SELECT symbol, period, batch_id, page_no, pos, epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS timestamp,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longAccount"'), '') AS DOUBLE) AS longaccount,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longShortRatio"'), '') AS DOUBLE) AS longshortratio,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."shortAccount"'), '') AS DOUBLE) AS shortaccount
    FROM e1
),
marks1 AS (
    SELECT symbol, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks WHERE endpoint = 'globalLongShortAccountRatio' GROUP BY symbol, period
),
new1 AS (
    SELECT d1.* FROM d1 LEFT JOIN marks1 m ON m.symbol = d1.symbol AND m.period IS NOT DISTINCT FROM d1.period
    WHERE (m.mark IS NULL OR d1."timestamp" > m.mark)
    QUALIFY row_number() OVER (PARTITION BY d1.symbol, d1.period, d1."timestamp"
                               ORDER BY d1.batch_id DESC, d1.page_no DESC, d1.pos DESC) = 1
),p2 AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages WHERE endpoint = 'topLongShortAccountRatio'
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
bad2 AS (SELECT DISTINCT symbol, period, batch_id FROM p2 WHERE NOT good),
e2 AS (
    SELECT p2.*, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p2
    WHERE good AND NOT EXISTS (SELECT 1 FROM bad2 b WHERE b.symbol = p2.symbol
                               AND b.period IS NOT DISTINCT FROM p2.period AND b.batch_id = p2.batch_id)
),
d2 AS (
    SELECT symbol, period, batch_id, page_no, pos, epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS timestamp,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longAccount"'), '') AS DOUBLE) AS longaccount,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longShortRatio"'), '') AS DOUBLE) AS longshortratio,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."shortAccount"'), '') AS DOUBLE) AS shortaccount
    FROM e2
),
marks2 AS (
    SELECT symbol, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks WHERE endpoint = 'topLongShortAccountRatio' GROUP BY symbol, period
),
new2 AS (
    SELECT d2.* FROM d2 LEFT JOIN marks2 m ON m.symbol = d2.symbol AND m.period IS NOT DISTINCT FROM d2.period
    WHERE (m.mark IS NULL OR d2."timestamp" > m.mark)
    QUALIFY row_number() OVER (PARTITION BY d2.symbol, d2.period, d2."timestamp"
                               ORDER BY d2.batch_id DESC, d2.page_no DESC, d2.pos DESC) = 1
),p3 AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages WHERE endpoint = 'topLongShortPositionRatio'
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
bad3 AS (SELECT DISTINCT symbol, period, batch_id FROM p3 WHERE NOT good),
e3 AS (
    SELECT p3.*, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p3
    WHERE good AND NOT EXISTS (SELECT 1 FROM bad3 b WHERE b.symbol = p3.symbol
                               AND b.period IS NOT DISTINCT FROM p3.period AND b.batch_id = p3.batch_id)
),
d3 AS (
    SELECT symbol, period, batch_id, page_no, pos, epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS timestamp,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longAccount"'), '') AS DOUBLE) AS longaccount,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."longShortRatio"'), '') AS DOUBLE) AS longshortratio,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."shortAccount"'), '') AS DOUBLE) AS shortaccount
    FROM e3
),
marks3 AS (
    SELECT symbol, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks WHERE endpoint = 'topLongShortPositionRatio' GROUP BY symbol, period
),
new3 AS (
    SELECT d3.* FROM d3 LEFT JOIN marks3 m ON m.symbol = d3.symbol AND m.period IS NOT DISTINCT FROM d3.period
    WHERE (m.mark IS NULL OR d3."timestamp" > m.mark)
    QUALIFY row_number() OVER (PARTITION BY d3.symbol, d3.period, d3."timestamp"
                               ORDER BY d3.batch_id DESC, d3.page_no DESC, d3.pos DESC) = 1
),p4 AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages WHERE endpoint = 'fundingRate'
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
bad4 AS (SELECT DISTINCT symbol, period, batch_id FROM p4 WHERE NOT good),
e4 AS (
    SELECT p4.*, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p4
    WHERE good AND NOT EXISTS (SELECT 1 FROM bad4 b WHERE b.symbol = p4.symbol
                               AND b.period IS NOT DISTINCT FROM p4.period AND b.batch_id = p4.batch_id)
),
d4 AS (
    SELECT symbol, period, batch_id, page_no, pos, epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."fundingTime"'), '') AS BIGINT) AS fundingtime,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."fundingRate"'), '') AS DOUBLE) AS fundingrate,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."markPrice"'), '') AS DOUBLE) AS markprice
    FROM e4
),
marks4 AS (
    SELECT symbol, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks WHERE endpoint = 'fundingRate' GROUP BY symbol, period
),
new4 AS (
    SELECT d4.* FROM d4 LEFT JOIN marks4 m ON m.symbol = d4.symbol AND m.period IS NOT DISTINCT FROM d4.period
    WHERE (m.mark IS NULL OR d4."fundingtime" > m.mark)
    QUALIFY row_number() OVER (PARTITION BY d4.symbol, d4.period, d4."fundingtime"
                               ORDER BY d4.batch_id DESC, d4.page_no DESC, d4.pos DESC) = 1
),p5 AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages WHERE endpoint = 'klines'
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
bad5 AS (SELECT DISTINCT symbol, period, batch_id FROM p5 WHERE NOT good),
e5 AS (
    SELECT p5.*, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p5
    WHERE good AND NOT EXISTS (SELECT 1 FROM bad5 b WHERE b.symbol = p5.symbol
                               AND b.period IS NOT DISTINCT FROM p5.period AND b.batch_id = p5.batch_id)
),
d5 AS (
    SELECT symbol, period, batch_id, page_no, pos, epoch_us(fetched_at) // 1000 AS fetched_ms,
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
    FROM e5
),
marks5 AS (
    SELECT symbol, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks WHERE endpoint = 'klines' GROUP BY symbol, period
),
new5 AS (
    SELECT d5.* FROM d5 LEFT JOIN marks5 m ON m.symbol = d5.symbol AND m.period IS NOT DISTINCT FROM d5.period
    WHERE d5.close_time <= d5.fetched_ms AND (m.mark IS NULL OR d5."open_time" > m.mark)
    QUALIFY row_number() OVER (PARTITION BY d5.symbol, d5.period, d5."open_time"
                               ORDER BY d5.batch_id DESC, d5.page_no DESC, d5.pos DESC) = 1
),p6 AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages WHERE endpoint = 'indexPriceKlines'
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
bad6 AS (SELECT DISTINCT symbol, period, batch_id FROM p6 WHERE NOT good),
e6 AS (
    SELECT p6.*, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p6
    WHERE good AND NOT EXISTS (SELECT 1 FROM bad6 b WHERE b.symbol = p6.symbol
                               AND b.period IS NOT DISTINCT FROM p6.period AND b.batch_id = p6.batch_id)
),
d6 AS (
    SELECT symbol, period, batch_id, page_no, pos, epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][0]'), '') AS BIGINT) AS open_time,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][1]'), '') AS DOUBLE) AS open,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][2]'), '') AS DOUBLE) AS high,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][3]'), '') AS DOUBLE) AS low,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][4]'), '') AS DOUBLE) AS close,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][6]'), '') AS BIGINT) AS close_time
    FROM e6
),
marks6 AS (
    SELECT symbol, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks WHERE endpoint = 'indexPriceKlines' GROUP BY symbol, period
),
new6 AS (
    SELECT d6.* FROM d6 LEFT JOIN marks6 m ON m.symbol = d6.symbol AND m.period IS NOT DISTINCT FROM d6.period
    WHERE d6.close_time <= d6.fetched_ms AND (m.mark IS NULL OR d6."open_time" > m.mark)
    QUALIFY row_number() OVER (PARTITION BY d6.symbol, d6.period, d6."open_time"
                               ORDER BY d6.batch_id DESC, d6.page_no DESC, d6.pos DESC) = 1
),
st AS (
    SELECT symbol, endpoint, period, sum(new_rows) AS new_rows, max(loaded_max) AS loaded_max,
           sum(new_rows) + sum(kept) AS total_rows
    FROM (
        SELECT symbol, 'openInterestHist' AS endpoint, period AS period, count(*) AS new_rows, max("timestamp") AS loaded_max, 0 AS kept
        FROM new0 GROUP BY ALL
        UNION ALL SELECT symbol, 'openInterestHist', period, 0, NULL, count(*) FROM open_interest s
        WHERE NOT EXISTS (SELECT 1 FROM new0 n WHERE n.symbol = s.symbol AND n."timestamp" = s."timestamp" AND n.period = s.period) GROUP BY ALL
        UNION ALL SELECT symbol, 'globalLongShortAccountRatio' AS endpoint, period AS period, count(*) AS new_rows, max("timestamp") AS loaded_max, 0 AS kept
        FROM new1 GROUP BY ALL
        UNION ALL SELECT symbol, 'globalLongShortAccountRatio', period, 0, NULL, count(*) FROM global_ls_account_ratio s
        WHERE NOT EXISTS (SELECT 1 FROM new1 n WHERE n.symbol = s.symbol AND n."timestamp" = s."timestamp" AND n.period = s.period) GROUP BY ALL
        UNION ALL SELECT symbol, 'topLongShortAccountRatio' AS endpoint, period AS period, count(*) AS new_rows, max("timestamp") AS loaded_max, 0 AS kept
        FROM new2 GROUP BY ALL
        UNION ALL SELECT symbol, 'topLongShortAccountRatio', period, 0, NULL, count(*) FROM top_ls_account_ratio s
        WHERE NOT EXISTS (SELECT 1 FROM new2 n WHERE n.symbol = s.symbol AND n."timestamp" = s."timestamp" AND n.period = s.period) GROUP BY ALL
        UNION ALL SELECT symbol, 'topLongShortPositionRatio' AS endpoint, period AS period, count(*) AS new_rows, max("timestamp") AS loaded_max, 0 AS kept
        FROM new3 GROUP BY ALL
        UNION ALL SELECT symbol, 'topLongShortPositionRatio', period, 0, NULL, count(*) FROM top_ls_position_ratio s
        WHERE NOT EXISTS (SELECT 1 FROM new3 n WHERE n.symbol = s.symbol AND n."timestamp" = s."timestamp" AND n.period = s.period) GROUP BY ALL
        UNION ALL SELECT symbol, 'fundingRate' AS endpoint, NULL::VARCHAR AS period, count(*) AS new_rows, max("fundingtime") AS loaded_max, 0 AS kept
        FROM new4 GROUP BY ALL
        UNION ALL SELECT symbol, 'fundingRate', NULL::VARCHAR, 0, NULL, count(*) FROM funding_rate s
        WHERE NOT EXISTS (SELECT 1 FROM new4 n WHERE n.symbol = s.symbol AND n."fundingtime" = s."fundingtime") GROUP BY ALL
        UNION ALL SELECT symbol, 'klines' AS endpoint, period AS period, count(*) AS new_rows, max("open_time") AS loaded_max, 0 AS kept
        FROM new5 GROUP BY ALL
        UNION ALL SELECT symbol, 'klines', period, 0, NULL, count(*) FROM klines s
        WHERE NOT EXISTS (SELECT 1 FROM new5 n WHERE n.symbol = s.symbol AND n."open_time" = s."open_time" AND n.period = s.period) GROUP BY ALL
        UNION ALL SELECT symbol, 'indexPriceKlines' AS endpoint, period AS period, count(*) AS new_rows, max("open_time") AS loaded_max, 0 AS kept
        FROM new6 GROUP BY ALL
        UNION ALL SELECT symbol, 'indexPriceKlines', period, 0, NULL, count(*) FROM index_price_klines s
        WHERE NOT EXISTS (SELECT 1 FROM new6 n WHERE n.symbol = s.symbol AND n."open_time" = s."open_time" AND n.period = s.period) GROUP BY ALL
    ) GROUP BY ALL
),
m AS (
    SELECT symbol, endpoint, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks GROUP BY ALL
),
pages AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good,
           CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid body'
                ELSE coalesce(json_extract_string(body, '$.msg'), 'no message') END AS err
    FROM feed_pages
),
fl AS (
    SELECT symbol, endpoint, period, arg_max(err, (batch_id, page_no, page_id)) AS error
    FROM pages WHERE NOT good GROUP BY ALL
),
j AS (
    SELECT sc.symbol, sc.endpoint, sc.period, coalesce(st.new_rows, 0) AS new_rows,
           coalesce(st.total_rows, 0) AS total_rows,
           CASE WHEN m.mark IS NULL THEN st.loaded_max WHEN st.loaded_max IS NULL THEN m.mark
                ELSE greatest(m.mark, st.loaded_max) END AS last_start_time,
           fl.error
    FROM scope sc
    LEFT JOIN st ON st.symbol = sc.symbol AND st.endpoint = sc.endpoint AND st.period IS NOT DISTINCT FROM sc.period
    LEFT JOIN m ON m.symbol = sc.symbol AND m.endpoint = sc.endpoint AND m.period IS NOT DISTINCT FROM sc.period
    LEFT JOIN fl ON fl.symbol = sc.symbol AND fl.endpoint = sc.endpoint AND fl.period IS NOT DISTINCT FROM sc.period
)
SELECT symbol, endpoint, period,
       CASE WHEN new_rows > 0 THEN 'ok' WHEN error IS NOT NULL THEN 'failed' ELSE 'no_new_data' END AS status,
       new_rows::BIGINT AS new_rows, total_rows::BIGINT AS total_rows, last_start_time,
       CASE WHEN new_rows = 0 AND error IS NOT NULL THEN error END AS error
FROM j
