-- Each retry's wait against its back-off and against the headers of the reply before it.
SELECT lead(request_id) OVER same_page AS request_id, run_id,
    epoch_us(lead(sent_at) OVER same_page) // 1000 - epoch_us(sent_at) // 1000 - coalesce(latency_ms, 0) AS waited_ms,
    least(250 * pow(2, greatest(attempt, 1) - 1), 15000)::BIGINT AS backoff_ms,
    greatest(wait_ms, retry_after_ms) AS demanded_ms,
    CASE
        WHEN demanded_ms > 0 AND waited_ms < demanded_ms THEN 'ignored_headers'
        WHEN waited_ms < backoff_ms THEN 'skipped_backoff'
        ELSE 'patient'
    END AS verdict
FROM (SELECT DISTINCT * FROM http_requests)
JOIN rate_limit_waits USING (request_id)
WINDOW same_page AS (PARTITION BY run_id, chunk_no, page_seq ORDER BY sent_at, request_id)
QUALIFY waited_ms IS NOT NULL AND (http_status IN (0, 429) OR http_status >= 500)
