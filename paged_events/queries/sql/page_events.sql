-- Every delivered event.
SELECT run_id, chunk_no, page_seq, pos, feed_id, event_id, timestamp_ms, payload FROM event_copies
