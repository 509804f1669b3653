-- The reset time and the waits that each reply's headers demand.
WITH headers AS (
    SELECT DISTINCT request_id, epoch_us(sent_at) // 1000 + coalesce(latency_ms, 0) AS now_ms,
        try_cast(regexp_extract(COLUMNS(['rate_remaining', 'rate_reset', 'retry_after']), '^-?\d{1,12}(\.\d{1,3})?$')
            AS DECIMAL(24, 3)),
        epoch_ms(try_strptime(
            regexp_extract(retry_after, '^[A-Za-z]{3}, (\d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d) GMT$', 1),
            '%d %b %Y %H:%M:%S'
        )) AS retry_at_ms
    FROM http_requests
)
SELECT request_id,
    (rate_reset * 1000)::BIGINT + if(rate_reset > 1000000000, 0, now_ms) AS reset_at_ms,
    if(rate_remaining <= 1 AND reset_at_ms > now_ms, reset_at_ms - now_ms + 100, 0) AS wait_ms,
    CASE WHEN retry_after > 0 THEN (retry_after * 1000)::BIGINT WHEN retry_at_ms > now_ms THEN retry_at_ms - now_ms END
        AS retry_after_ms
FROM headers
