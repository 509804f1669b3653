-- The checkpoints of the valid ingest runs after a restart.
SELECT run_id, chunk_no,
    if(ended IS NULL, next_cursor, last_cursor) AS next_cursor,
    coalesce(reached, last_ts) AS last_ts,
    (fetched_count + coalesce(fetched, 0))::BIGINT AS fetched_count,
    (inserted_count + coalesce(inserted, 0))::BIGINT AS inserted_count,
    CASE WHEN ended THEN 'completed' WHEN NOT ended THEN 'running' ELSE status END AS status
FROM reconcile_checkpoints
LEFT JOIN (
    SELECT run_id, chunk_no,
        last(next_cursor ORDER BY page_seq) AS last_cursor,
        last(min_ts ORDER BY page_seq) FILTER (min_ts IS NOT NULL) AS reached,
        sum(fetched) AS fetched, sum(inserted) AS inserted, bool_or(ends_chunk) AS ended
    FROM resumed_pages
    GROUP BY ALL
) USING (run_id, chunk_no)
WHERE run_id IN (SELECT run_id FROM valid_ingest_runs)
