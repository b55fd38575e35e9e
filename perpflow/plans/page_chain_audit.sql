WITH p AS (
  SELECT DISTINCT page_id, batch_id, symbol, endpoint, coalesce(period, '-') AS period, page_no, status, body,
    status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good,
    CASE endpoint WHEN 'fundingRate' THEN 1000 ELSE 1500 END AS page_limit
  FROM feed_pages WHERE endpoint IN ('klines', 'indexPriceKlines', 'fundingRate')
), t AS (
  SELECT * EXCLUDE (status, body), json_array_length(body) >= page_limit AS is_full,
    list_transform(CAST(body AS JSON[]), lambda e: try_cast(e ->> (CASE endpoint WHEN 'fundingRate' THEN '$.fundingTime' ELSE '$[0]' END) AS BIGINT)) AS times
  FROM p WHERE good
), f AS (
  SELECT batch_id, symbol, endpoint, period, count(DISTINCT page_id) AS pages, max(page_no) AS last_no,
    bool_or(is_full AND page_no = top) AS open_end
  FROM (SELECT *, max(page_no) OVER (PARTITION BY batch_id, symbol, endpoint, period) AS top FROM t)
  GROUP BY ALL
), ok AS (
  SELECT * FROM f ANTI JOIN (SELECT * FROM p WHERE NOT good) USING (batch_id, symbol, endpoint, period)
), missing AS (
  SELECT batch_id, symbol, endpoint, period, count(*) AS missing_pages, min(k) AS first_missing, max(k) AS last_missing
  FROM (SELECT *, unnest(range(0, last_no + 1 + open_end::INT)) AS k FROM ok) x
  ANTI JOIN (SELECT batch_id, symbol, endpoint, period, page_no AS k FROM t) y USING (batch_id, symbol, endpoint, period, k)
  GROUP BY ALL
)
SELECT ok.batch_id, ok.symbol, ok.endpoint, nullif(ok.period, '-') AS period, pages,
  coalesce(missing_pages, 0) AS missing_pages, missing_pages IS NULL AS complete,
  1 + (SELECT max(list_max(times)) FROM t WHERE (t.batch_id, t.symbol, t.endpoint, t.period) = (ok.batch_id, ok.symbol, ok.endpoint, ok.period) AND t.page_no < first_missing) AS lost_from,
  (SELECT min(list_min(times)) FROM t WHERE (t.batch_id, t.symbol, t.endpoint, t.period) = (ok.batch_id, ok.symbol, ok.endpoint, ok.period) AND t.page_no > last_missing) - 1 AS lost_to
FROM ok LEFT JOIN missing USING (batch_id, symbol, endpoint, period)
