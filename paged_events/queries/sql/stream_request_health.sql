-- Each feed's requests per minute by outcome.
SELECT feed_id, date_trunc('minute', sent_at) AS window_start, count(*) AS request_count,
    count(*) FILTER (http_status BETWEEN 200 AND 299) AS ok_count,
    count(*) FILTER (http_status = 429) AS throttled_count,
    request_count - ok_count - throttled_count AS failed_count,
    avg(latency_ms) FILTER (http_status BETWEEN 200 AND 299) AS mean_ok_latency_ms
FROM (SELECT DISTINCT * FROM http_requests)
GROUP BY feed_id, window_start
