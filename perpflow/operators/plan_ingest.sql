-- Request implied per run, configured symbol and feed from the current marks.
WITH marks AS (
    SELECT symbol, endpoint, period, arg_max(last_startTime, (update_time, last_startTime)) AS mark
    FROM watermarks GROUP BY ALL
),
syms AS (
    SELECT DISTINCT batch_id, trim(s) AS symbol, coalesce(period, '1h') AS run_period
    FROM (SELECT batch_id, period, unnest(string_split(symbols, ',')) AS s FROM collector_runs)
    WHERE trim(s) <> ''
),
feeds(endpoint, periodic, first_start, page_limit) AS (
    VALUES ('openInterestHist', true, NULL::BIGINT, 500),
           ('globalLongShortAccountRatio', true, NULL::BIGINT, 500),
           ('topLongShortAccountRatio', true, NULL::BIGINT, 500),
           ('topLongShortPositionRatio', true, NULL::BIGINT, 500),
           ('fundingRate', false, 1567641600000, 1000),
           ('klines', true, 1567641600000, 1500),
           ('indexPriceKlines', true, 1567641600000, 1500)
),
plan AS (
    SELECT s.batch_id, s.symbol, f.endpoint, CASE WHEN f.periodic THEN s.run_period END AS period,
           f.first_start, f.page_limit
    FROM syms s, feeds f
)
SELECT p.batch_id, p.symbol, p.endpoint, p.period,
       CASE WHEN m.mark IS NULL THEN 'first_run' ELSE 'incremental' END AS mode,
       coalesce(m.mark + 1, p.first_start) AS start_time,
       p.page_limit::INT AS page_limit
FROM plan p
LEFT JOIN marks m ON m.symbol = p.symbol AND m.endpoint = p.endpoint AND m.period IS NOT DISTINCT FROM p.period
