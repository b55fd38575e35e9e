-- Per run, configured symbol and feed: what that run's own pages delivered, ignoring marks.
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
p AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good FROM feed_pages
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
facts AS (SELECT symbol, endpoint, period, batch_id, count(*) AS n_pages, bool_or(NOT good) AS failed FROM p GROUP BY ALL),
e AS (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p WHERE good),
t AS (
        SELECT symbol, endpoint, period, batch_id, TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS time
        FROM e WHERE endpoint = 'openInterestHist'
        UNION ALL SELECT symbol, endpoint, period, batch_id, TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS time
        FROM e WHERE endpoint = 'globalLongShortAccountRatio'
        UNION ALL SELECT symbol, endpoint, period, batch_id, TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS time
        FROM e WHERE endpoint = 'topLongShortAccountRatio'
        UNION ALL SELECT symbol, endpoint, period, batch_id, TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."timestamp"'), '') AS BIGINT) AS time
        FROM e WHERE endpoint = 'topLongShortPositionRatio'
        UNION ALL SELECT symbol, endpoint, period, batch_id, TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || ']."fundingTime"'), '') AS BIGINT) AS time
        FROM e WHERE endpoint = 'fundingRate'
        UNION ALL SELECT symbol, endpoint, period, batch_id, TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][0]'), '') AS BIGINT) AS time
        FROM e WHERE endpoint = 'klines' AND TRY_CAST(json_extract_string(body, '$[' || pos || '][6]') AS BIGINT) <= epoch_us(fetched_at) // 1000
        UNION ALL SELECT symbol, endpoint, period, batch_id, TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][0]'), '') AS BIGINT) AS time
        FROM e WHERE endpoint = 'indexPriceKlines' AND TRY_CAST(json_extract_string(body, '$[' || pos || '][6]') AS BIGINT) <= epoch_us(fetched_at) // 1000
),
per AS (SELECT symbol, endpoint, period, batch_id, count(DISTINCT time) AS n_times, max(time) AS max_time
        FROM t WHERE time IS NOT NULL GROUP BY ALL),
j AS (
    SELECT pl.batch_id, pl.symbol, pl.endpoint,
           CASE WHEN f.n_pages IS NULL THEN 'skipped' WHEN f.failed THEN 'failed'
                WHEN coalesce(x.n_times, 0) = 0 THEN 'no_new_data' ELSE 'ok' END AS status,
           x.n_times, x.max_time
    FROM plan pl
    LEFT JOIN facts f ON f.symbol = pl.symbol AND f.endpoint = pl.endpoint
        AND f.period IS NOT DISTINCT FROM pl.period AND f.batch_id = pl.batch_id
    LEFT JOIN per x ON x.symbol = pl.symbol AND x.endpoint = pl.endpoint
        AND x.period IS NOT DISTINCT FROM pl.period AND x.batch_id = pl.batch_id
)
SELECT batch_id, symbol, endpoint, status,
       CASE WHEN status = 'ok' THEN n_times ELSE 0 END::BIGINT AS rows,
       CASE WHEN status = 'ok' THEN max_time END AS last_time
FROM j
