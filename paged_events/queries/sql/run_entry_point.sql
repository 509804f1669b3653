-- How every configured run ends.
SELECT run_id, outcome,
    if(outcome = 'explored', (SELECT count(*) FROM probe_responses p WHERE p.run_id = r.run_id), NULL) AS probes,
    if(outcome IN ('complete', 'incomplete'),
        (SELECT coalesce(sum(p.inserted), 0)::BIGINT FROM resumed_pages p WHERE p.run_id = r.run_id), NULL) AS inserted,
    if(outcome = 'complete' AND auto_submit,
        (SELECT count(*) FROM ingested_events e WHERE e.feed_id = r.feed_id) + (
            SELECT coalesce(sum(p.inserted), 0)::BIGINT
            FROM resumed_pages p
            JOIN parsed_pages l USING (run_id, chunk_no, page_seq)
            WHERE l.feed_id = r.feed_id
        ), NULL) AS exported
FROM (
    SELECT run_id, feed_id, auto_submit,
        CASE
            WHEN s.error IS NOT NULL THEN 'rejected'
            WHEN s.run_mode = 'explore' THEN 'explored'
            WHEN run_id IN (SELECT run_id FROM ingest_resume WHERE status <> 'completed') THEN 'incomplete'
            ELSE 'complete'
        END AS outcome
    FROM validate_run_settings s
    JOIN ingest_runs USING (run_id)
) r
