-- The timestamp of every item that has a string id.
SELECT run_id, chunk_no, page_seq, pos, form, timestamp_ms FROM page_items WHERE raw_id IS NOT NULL
