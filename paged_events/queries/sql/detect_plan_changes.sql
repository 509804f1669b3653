-- How each valid ingest run's checkpoints differ from its plan.
SELECT *, verdict = 'count_changed' AS will_reset
FROM (
    SELECT run_id,
        count(p.start_ms) AS planned_chunks,
        count(s.start_ms) AS saved_chunks,
        count(*) FILTER ((p.start_ms = s.start_ms AND p.end_ms = s.end_ms) IS NOT TRUE) AS differing_chunks,
        CASE
            WHEN saved_chunks = 0 THEN 'fresh'
            WHEN saved_chunks <> planned_chunks THEN 'count_changed'
            WHEN differing_chunks > 0 THEN 'bounds_changed'
            ELSE 'unchanged'
        END AS verdict
    FROM chunk_bounds p
    FULL JOIN worker_checkpoints s USING (run_id, chunk_no)
    GROUP BY run_id
)
WHERE planned_chunks > 0
