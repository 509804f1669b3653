-- The runs that were denied or used the fallback endpoint.
SELECT run_id, count(*) FILTER (denied) AS denials,
    min(sent_at) FILTER (denied) AS first_denied_at,
    min(sent_at) FILTER (fallback) AS fell_back_at,
    count(*) FILTER (ok AND NOT fallback) AS main_pages,
    count(*) FILTER (ok AND fallback) AS fallback_pages,
    avg(latency_ms) FILTER (ok AND NOT fallback) AS main_latency_ms,
    avg(latency_ms) FILTER (ok AND fallback) AS fallback_latency_ms
FROM (
    SELECT DISTINCT *, http_status IN (401, 403) AS denied, http_status BETWEEN 200 AND 299 AS ok,
        endpoint = 'events' AS fallback
    FROM http_requests
)
GROUP BY run_id
HAVING bool_or(denied OR fallback)
