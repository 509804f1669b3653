-- Each endpoint's least-squares line of latency over reply size.
WITH points AS (
    SELECT DISTINCT request_id, endpoint, latency_ms AS y, response_bytes / 1000 AS x
    FROM http_requests
    WHERE http_status BETWEEN 200 AND 299 AND latency_ms IS NOT NULL AND response_bytes IS NOT NULL
), lines AS (
    SELECT endpoint, if(min(x) < max(x), regr_slope(y, x), 0) AS ms_per_kb, avg(y) - ms_per_kb * avg(x) AS base_ms
    FROM points
    GROUP BY endpoint
)
SELECT endpoint, count(*) AS request_count, base_ms, ms_per_kb,
    sqrt(avg(pow(y - base_ms - ms_per_kb * x, 2))) AS rmse_ms
FROM points
JOIN lines USING (endpoint)
GROUP BY ALL
