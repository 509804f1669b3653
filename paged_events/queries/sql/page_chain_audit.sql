-- Each chunk's missing pages, unreadable pages and broken cursor links.
SELECT p.run_id, p.chunk_no, count(*) AS page_count,
    greatest(max(p.page_seq) + 1, 0) - count(*) FILTER (p.page_seq >= 0) AS missing_pages,
    count(*) FILTER (NOT p.readable) AS unreadable_pages,
    count(*) FILTER (b.readable AND (nullif(p.request_cursor, '') = b.next_cursor) IS NOT TRUE) AS broken_links,
    NOT arg_max(p.readable, p.page_seq) AS ends_unreadable,
    missing_pages + unreadable_pages + broken_links = 0 AS intact
FROM parsed_pages p
LEFT JOIN parsed_pages b ON b.run_id = p.run_id AND b.chunk_no = p.chunk_no AND b.page_seq = p.page_seq - 1
GROUP BY p.run_id, p.chunk_no
