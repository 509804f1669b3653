-- The events within their chunk that come before the chunk's first event below its start.
SELECT run_id, chunk_no, page_seq, pos, event_id, timestamp_ms FROM event_copies WHERE before_stop
