-- Per series-batch: distinct pages, whether any page is bad, and the first bad page with its error.
WITH p AS (
    SELECT *, NOT (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END) AS bad,
           CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid body'
                ELSE coalesce(json_extract_string(body, '$.msg'), 'no message') END AS err
    FROM feed_pages
)
SELECT symbol, endpoint, period, batch_id, count(DISTINCT page_id) AS pages, bool_or(bad) AS failed,
       min(page_no) FILTER (WHERE bad) AS bad_page_no,
       arg_min(status, (page_no, page_id)) FILTER (WHERE bad) AS status,
       arg_min(err, (page_no, page_id)) FILTER (WHERE bad) AS error
FROM p GROUP BY symbol, endpoint, period, batch_id
