-- Runs overtaken by a run that started later but has a smaller batch id.
SELECT r.batch_id, r.started_at, count(*) AS overtaken_by,
       (epoch_us(r.landed_at) - epoch_us(r.started_at)) // 1000 AS delay_ms
FROM collector_runs r JOIN collector_runs o ON o.batch_id < r.batch_id AND o.started_at > r.started_at
GROUP BY r.batch_id, r.started_at, r.landed_at
