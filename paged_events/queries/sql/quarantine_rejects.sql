-- Every unreadable page and every item that is no event.
SELECT run_id, chunk_no, page_seq, -1 AS pos,
    if(shape = 'unknown', 'unknown_shape', 'unparseable_page') AS reason, body AS raw_text
FROM parsed_pages
WHERE NOT readable
UNION ALL
SELECT run_id, chunk_no, page_seq, pos,
    CASE
        WHEN json_type(item) <> 'OBJECT' THEN 'not_object'
        WHEN raw_id IS NULL THEN 'id_not_string'
        WHEN raw_id = '' THEN 'empty_id'
        WHEN form = 'out_of_range' THEN 'timestamp_out_of_range'
        ELSE 'invalid_timestamp'
    END,
    item::VARCHAR
FROM page_items
ANTI JOIN event_copies USING (run_id, chunk_no, page_seq, pos)
