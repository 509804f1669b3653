-- What each write task achieves when the queue is drained in order.
WITH added AS (
    SELECT min(task_id) AS task_id
    FROM task_rows
    WHERE committed AND event_id NOT IN (SELECT event_id FROM ingested_events)
    GROUP BY event_id
)
SELECT t.task_id, committed, len(event_rows) AS offered,
    (SELECT count(*) FROM added WHERE added.task_id = t.task_id) AS inserted,
    committed AND c.start_ms IS NOT NULL AS checkpoint_updated
FROM checked_tasks t
LEFT JOIN worker_checkpoints c USING (run_id, chunk_no)
