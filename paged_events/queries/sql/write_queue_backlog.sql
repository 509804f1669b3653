-- Each run's queued writes.
SELECT run_id, count(*) AS pending_writes, sum(len(event_rows))::BIGINT AS pending_events,
    count(DISTINCT chunk_no) AS waiting_chunks, min(enqueued_at) AS oldest_enqueued_at,
    pending_writes >= 100 AS holds_workers_back
FROM (SELECT DISTINCT * FROM write_tasks)
GROUP BY run_id
