-- What each page of a planned chunk means to its worker.
SELECT run_id, chunk_no, page_seq,
    coalesce(records, 0) AS fetched, coalesce(valid_events, 0) AS valid, coalesce(kept_events, 0) AS kept,
    min_ts, coalesce(min_ts < start_ms, false) AS crossed, next_cursor,
    crossed OR NOT has_more OR coalesce(next_cursor, '') = '' AS ends_chunk
FROM parsed_pages
JOIN chunk_bounds USING (run_id, chunk_no)
LEFT JOIN (
    SELECT run_id, chunk_no, page_seq, count(raw_id) AS records FROM page_items GROUP BY ALL
) USING (run_id, chunk_no, page_seq)
LEFT JOIN (
    SELECT run_id, chunk_no, page_seq,
        count(*) AS valid_events, count(*) FILTER (kept) AS kept_events, min(timestamp_ms) AS min_ts
    FROM event_copies
    GROUP BY ALL
) USING (run_id, chunk_no, page_seq)
