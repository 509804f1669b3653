-- Every item that is an object with a string id.
SELECT run_id, chunk_no, page_seq, pos, raw_id, item::VARCHAR AS item_json FROM page_items WHERE raw_id IS NOT NULL
