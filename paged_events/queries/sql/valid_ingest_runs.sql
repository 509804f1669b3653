-- The effective settings of the runs that ingest and can start.
SELECT s.*, r.feed_id, r.started_at
FROM validate_run_settings s
JOIN ingest_runs r USING (run_id)
WHERE s.error IS NULL AND s.run_mode = 'ingest'
