-- The kept events of the week from 2026-01-12.
SELECT run_id, chunk_no, page_seq, pos, event_id, timestamp_ms, payload
FROM event_copies
WHERE kept AND timestamp_ms >= 1768176000000 AND timestamp_ms < 1768780800000
