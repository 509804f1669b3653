-- The chunk of the latest run that covers each stored event.
SELECT event_id, run_id, chunk_no
FROM ingested_events e
LEFT JOIN (SELECT * FROM chunk_bounds JOIN valid_ingest_runs USING (run_id)) c
    ON c.feed_id = e.feed_id AND timestamp_ms >= start_ms AND timestamp_ms < end_ms
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY started_at DESC, run_id DESC) = 1
