-- Each run's repeated deliveries by their distance from the copy before.
SELECT run_id, cause, count(*) AS repeats, count(DISTINCT event_id) AS event_count,
    count(*) FILTER (moved) AS time_changed
FROM (
    SELECT run_id, event_id, timestamp_ms <> lag(timestamp_ms) OVER same_id AS moved,
        CASE
            WHEN feed_id <> lag(feed_id) OVER same_id THEN 'other_feed'
            WHEN run_id <> lag(run_id) OVER same_id THEN 'other_run'
            WHEN chunk_no <> lag(chunk_no) OVER same_id THEN 'other_chunk'
            WHEN page_seq <> lag(page_seq) OVER same_id THEN 'other_page'
            ELSE 'same_page'
        END AS cause
    FROM event_copies
    WINDOW same_id AS (PARTITION BY event_id ORDER BY arrival)
    QUALIFY row_number() OVER same_id > 1
)
GROUP BY run_id, cause
