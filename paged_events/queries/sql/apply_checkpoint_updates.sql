-- Each checkpoint with the state of its highest queued task, if it has one.
SELECT run_id, chunk_no, c.start_ms, c.end_ms, u.* EXCLUDE (run_id, chunk_no)
FROM worker_checkpoints c
JOIN (
    SELECT run_id, chunk_no, next_cursor, last_ts, fetched_count, inserted_count, status, task_id FROM write_tasks
    UNION ALL
    SELECT run_id, chunk_no, next_cursor, last_ts, fetched_count, inserted_count, status, NULL FROM worker_checkpoints
) u USING (run_id, chunk_no)
QUALIFY row_number() OVER (PARTITION BY run_id, chunk_no ORDER BY u.task_id DESC NULLS LAST) = 1
