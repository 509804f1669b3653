-- Each refused cursor against the next successful request of its chunk.
WITH placed AS (
    SELECT DISTINCT * FROM http_requests JOIN decode_cursors USING (request_id)
)
SELECT a.request_id, b.request_id AS recovery_id, a.cursor_ts AS refused_ts, b.cursor_ts AS resumed_ts,
    CASE
        WHEN recovery_id IS NULL THEN 'not_recovered'
        WHEN refused_ts IS NULL OR resumed_ts IS NULL THEN 'unknown'
        WHEN resumed_ts = refused_ts THEN 'same'
        WHEN resumed_ts > refused_ts THEN 'reread'
        ELSE 'skipped'
    END AS verdict
FROM (FROM placed WHERE http_status = 400) a
LEFT JOIN (FROM placed WHERE http_status BETWEEN 200 AND 299) b
    ON b.run_id = a.run_id AND b.chunk_no = a.chunk_no AND (b.sent_at, b.request_id) > (a.sent_at, a.request_id)
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY b.sent_at, b.request_id) = 1
