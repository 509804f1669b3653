-- The attempts at each wanted page and how they ended.
SELECT run_id, chunk_no, page_seq, count(*) AS attempts,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 500) AS server_errors,
    count(*) FILTER (http_status = 0) AS no_reply,
    count(DISTINCT endpoint) > 1 AS switched_endpoint,
    (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) // 1000 AS retry_ms,
    last(
        CASE
            WHEN http_status BETWEEN 200 AND 299 THEN 'ok'
            WHEN http_status IN (0, 429) OR http_status >= 500 THEN if(attempt >= 8, 'exhausted', 'pending')
            ELSE 'refused'
        END
        ORDER BY sent_at, request_id
    ) AS outcome
FROM (SELECT DISTINCT * FROM http_requests)
GROUP BY run_id, chunk_no, page_seq
