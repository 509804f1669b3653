-- Every distinct page in one form.
SELECT run_id, chunk_no, page_seq, shape, item_count, has_more, next_cursor, total FROM parsed_pages
