-- Every page that must not be loaded, once per page id, with the reason.
WITH p AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS good
    FROM feed_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
bad AS (SELECT DISTINCT symbol, endpoint, period, batch_id FROM p WHERE NOT good)
SELECT page_id, batch_id, symbol, endpoint, period, page_no, status,
       CASE WHEN status <> 200 THEN 'http_error' WHEN NOT good THEN 'invalid_body' ELSE 'voided' END AS reason
FROM p
WHERE EXISTS (SELECT 1 FROM bad b WHERE b.symbol = p.symbol AND b.endpoint = p.endpoint
              AND b.period IS NOT DISTINCT FROM p.period AND b.batch_id = p.batch_id)
