-- Each checkpoint's inserted count against the stored events of its feed and bounds.
SELECT run_id, chunk_no, if(r.feed_id IS NULL, NULL, count(event_id)) AS stored_count,
    stored_count - inserted_count AS difference,
    CASE sign(difference) WHEN 0 THEN 'match' WHEN 1 THEN 'surplus' WHEN -1 THEN 'missing' ELSE 'unknown_run' END
        AS verdict
FROM worker_checkpoints
LEFT JOIN ingest_runs r USING (run_id)
LEFT JOIN ingested_events e ON e.feed_id = r.feed_id AND timestamp_ms >= start_ms AND timestamp_ms < end_ms
GROUP BY run_id, chunk_no, r.feed_id, inserted_count
