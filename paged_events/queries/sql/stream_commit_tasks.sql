-- Each checkpoint with the state of its highest committing task, if it has one.
SELECT *
FROM (
    SELECT run_id, chunk_no, next_cursor, last_ts, fetched_count, inserted_count, status, task_id
    FROM checked_tasks
    SEMI JOIN worker_checkpoints USING (run_id, chunk_no)
    WHERE committed
    UNION ALL
    SELECT run_id, chunk_no, next_cursor, last_ts, fetched_count, inserted_count, status, NULL FROM worker_checkpoints
)
QUALIFY row_number() OVER (PARTITION BY run_id, chunk_no ORDER BY task_id DESC NULLS LAST) = 1
