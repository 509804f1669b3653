-- Each run's throttled requests, in bursts that last two seconds from their first request.
WITH RECURSIVE throttled AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY sent_at, request_id) AS place
    FROM (SELECT DISTINCT * FROM http_requests WHERE http_status = 429)
), grouped(run_id, place, opened_at) AS (
    SELECT run_id, place, sent_at FROM throttled WHERE place = 1
    UNION ALL
    SELECT t.run_id, t.place, if(epoch_us(sent_at) - epoch_us(opened_at) >= 2000000, sent_at, opened_at)
    FROM grouped g
    JOIN throttled t ON t.run_id = g.run_id AND t.place = g.place + 1
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY opened_at) AS burst_no, opened_at,
    max(sent_at) AS last_at, count(*) AS request_count, count(DISTINCT chunk_no) AS chunk_count
FROM grouped
JOIN throttled USING (run_id, place)
GROUP BY run_id, opened_at
