-- Each run's checkpoints, summed.
SELECT run_id,
    count(*) AS chunks,
    count(*) FILTER (status = 'running') AS running,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'failed') AS failed,
    completed = chunks AS all_completed,
    sum(fetched_count)::BIGINT AS total_fetched,
    sum(inserted_count)::BIGINT AS total_inserted,
    100 * total_inserted::DOUBLE / nullif(greatest(coalesce(target_events, 3000000), 0), 0) AS percent_done,
    max(updated_at) AS last_update
FROM worker_checkpoints
LEFT JOIN ingest_runs USING (run_id)
GROUP BY run_id, target_events
