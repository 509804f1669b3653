-- Where each unfinished chunk goes on.
SELECT run_id, chunk_no,
    coalesce(next_cursor, at_end.token) AS resume_cursor,
    cursor_ts AS resume_ts,
    at_last.token AS fallback_cursor,
    greatest(least(coalesce(cursor_ts, last_ts, end_ms), end_ms)::HUGEINT - start_ms, 0)::BIGINT AS remaining_ms
FROM worker_checkpoints
JOIN time_tokens at_end ON at_end.ts = end_ms
LEFT JOIN time_tokens at_last ON at_last.ts = last_ts
LEFT JOIN cursor_fields ON cursor_text = coalesce(next_cursor, at_end.token)
WHERE status <> 'completed'
