-- The next page of stored events for every unfinished checkpoint.
WITH positions AS (
    SELECT run_id, chunk_no, feed_id, batch_size, coalesce(cursor_ts, end_ms) AS at_ms,
        if(cursor_ts IS NULL, '', coalesce(cursor_id, '')) AS at_id
    FROM worker_checkpoints
    JOIN valid_ingest_runs USING (run_id)
    LEFT JOIN cursor_fields ON cursor_text = next_cursor
    WHERE status <> 'completed'
)
SELECT run_id, chunk_no,
    (row_number() OVER (PARTITION BY run_id, chunk_no ORDER BY timestamp_ms DESC, event_id DESC) - 1)::INTEGER AS pos,
    event_id, timestamp_ms, count(*) OVER (PARTITION BY run_id, chunk_no) > batch_size AS has_more
FROM positions
JOIN ingested_events USING (feed_id)
WHERE timestamp_ms < at_ms OR (timestamp_ms = at_ms AND event_id < at_id)
QUALIFY pos < batch_size
