-- The checkpoint table after resetting runs with a new partition count and adding missing chunks.
WITH kept AS (
    SELECT run_id, chunk_no, start_ms, end_ms, next_cursor, last_ts, fetched_count, inserted_count, status
    FROM worker_checkpoints
    WHERE run_id NOT IN (SELECT run_id FROM detect_plan_changes WHERE will_reset)
)
SELECT *, 'kept' AS origin FROM kept
UNION ALL
SELECT run_id, chunk_no, start_ms, end_ms, NULL, NULL, 0, 0, 'running', if(will_reset, 'reset', 'created')
FROM chunk_bounds
JOIN detect_plan_changes USING (run_id)
ANTI JOIN kept USING (run_id, chunk_no)
