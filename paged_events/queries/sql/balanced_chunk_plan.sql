-- Up to eight chunks per feed, cut at the exact eighths of its event times.
WITH cuts AS (
    SELECT DISTINCT feed_id, unnest([times[i * len(times) // 8 + 1] FOR i IN range(8)]) AS start_ms,
        times[-1] AS last_ms
    FROM (SELECT feed_id, list(timestamp_ms ORDER BY timestamp_ms) AS times FROM ingested_events GROUP BY feed_id)
), bounds AS (
    SELECT feed_id, (row_number() OVER in_order - 1)::INTEGER AS chunk_no, start_ms,
        coalesce(lead(start_ms) OVER in_order, last_ms + 1) AS end_ms
    FROM cuts
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY start_ms)
)
SELECT bounds.*, count(*) AS event_count
FROM bounds
JOIN ingested_events USING (feed_id)
WHERE timestamp_ms >= start_ms AND timestamp_ms < end_ms
GROUP BY ALL
