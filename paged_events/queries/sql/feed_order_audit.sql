-- How each planned chunk's events depart from newest-first order.
SELECT run_id, chunk_no, count(*) AS event_count,
    count(*) FILTER (timestamp_ms > time_before) AS inversions,
    count(*) FILTER (timestamp_ms = time_before AND page_seq <> page_before AND event_id <> id_before) AS edge_ties,
    count(DISTINCT event_id) FILTER (in_range) - count(DISTINCT event_id) FILTER (before_stop) AS lost_ids
FROM (
    SELECT *, lag(timestamp_ms) OVER in_order AS time_before, lag(page_seq) OVER in_order AS page_before,
        lag(event_id) OVER in_order AS id_before
    FROM event_copies
    WHERE planned
    WINDOW in_order AS (PARTITION BY run_id, chunk_no ORDER BY page_seq, pos)
)
GROUP BY run_id, chunk_no
