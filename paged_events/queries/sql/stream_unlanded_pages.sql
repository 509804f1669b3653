-- The successful requests whose page didn't land within 45 seconds.
SELECT DISTINCT request_id, run_id, chunk_no, page_seq, sent_at,
    run_id IN (SELECT run_id FROM raw_pages) AS run_has_pages
FROM http_requests r
WHERE http_status BETWEEN 200 AND 299 AND NOT EXISTS (
    FROM raw_pages p
    WHERE p.run_id = r.run_id AND p.chunk_no = r.chunk_no AND p.page_seq = r.page_seq
        AND epoch_us(fetched_at) - epoch_us(sent_at) BETWEEN 0 AND 45000000
)
