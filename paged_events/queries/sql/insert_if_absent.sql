-- The queued rows that a bulk load adds to the event table.
SELECT event_id, feed_id, timestamp_ms, payload, task_id
FROM task_rows
WHERE sound AND event_id NOT IN (SELECT event_id FROM ingested_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY task_id, pos) = 1
