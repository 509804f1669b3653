-- The events within their page's chunk.
SELECT run_id, chunk_no, page_seq, pos, event_id, timestamp_ms FROM event_copies WHERE in_range
