-- The span of each feed's delivered events, and how many lie outside all its runs.
SELECT feed_id, count(timestamp_ms) AS event_count, min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts,
    count(*) FILTER (NOT covered) AS uncovered_count
FROM (SELECT DISTINCT feed_id FROM raw_pages)
LEFT JOIN (
    SELECT *, EXISTS (
        FROM valid_ingest_runs r
        WHERE r.feed_id = e.feed_id AND timestamp_ms BETWEEN min_timestamp_ms AND max_timestamp_ms
    ) AS covered
    FROM event_copies e
) USING (feed_id)
GROUP BY feed_id
