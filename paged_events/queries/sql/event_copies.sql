-- Every delivered event, with its place in the order of arrival and its standing against its planned chunk.
SELECT run_id, chunk_no, page_seq, pos, feed_id, raw_id AS event_id, timestamp_ms, item::VARCHAR AS payload,
    row_number() OVER (ORDER BY fetched_at, run_id, chunk_no, page_seq, pos) AS arrival,
    start_ms IS NOT NULL AS planned,
    timestamp_ms < start_ms AS below,
    timestamp_ms >= start_ms AND timestamp_ms < end_ms AS in_range,
    in_range AND NOT bool_or(below) OVER (PARTITION BY run_id, chunk_no, page_seq ORDER BY pos) AS kept,
    in_range AND NOT bool_or(below) OVER (PARTITION BY run_id, chunk_no ORDER BY page_seq, pos) AS before_stop
FROM page_items
LEFT JOIN chunk_bounds USING (run_id, chunk_no)
WHERE raw_id <> '' AND timestamp_ms IS NOT NULL
