-- The progress of each planned chunk that has pages, and whether all of them are there.
SELECT run_id, chunk_no, count(*) AS page_count, sum(fetched)::BIGINT AS fetched_count, sum(kept)::BIGINT AS kept_count,
    last(s.next_cursor ORDER BY page_seq) AS next_cursor,
    last(min_ts ORDER BY page_seq) FILTER (min_ts IS NOT NULL) AS last_ts,
    last(ends_chunk ORDER BY page_seq) AS ended,
    ended AND NOT ends_unreadable AND missing_pages = 0 AS safe
FROM page_stats s
JOIN page_chain_audit USING (run_id, chunk_no)
GROUP BY run_id, chunk_no, ends_unreadable, missing_pages
