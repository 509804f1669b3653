-- The pages met by following cursors from each planned chunk's start token.
WITH RECURSIVE answers AS (
    SELECT run_id, chunk_no, page_seq, request_cursor, s.next_cursor, ends_chunk
    FROM page_stats s
    JOIN parsed_pages USING (run_id, chunk_no, page_seq)
    WHERE readable
    QUALIFY page_seq = min(page_seq) OVER (PARTITION BY run_id, chunk_no, request_cursor)
), linked AS (
    SELECT a.*, b.page_seq AS next_seq
    FROM answers a
    LEFT JOIN answers b ON b.run_id = a.run_id AND b.chunk_no = a.chunk_no AND b.request_cursor = a.next_cursor
), walk AS (
    SELECT linked.*, [page_seq] AS trail
    FROM linked
    JOIN plan_time_chunks USING (run_id, chunk_no)
    WHERE request_cursor = start_token
    UNION ALL
    SELECT l.*, list_append(w.trail, l.page_seq)
    FROM walk w
    JOIN linked l ON l.run_id = w.run_id AND l.chunk_no = w.chunk_no AND l.page_seq = w.next_seq
    WHERE NOT w.ends_chunk AND NOT list_contains(w.trail, l.page_seq)
)
SELECT run_id, chunk_no, len(trail) - 1 AS hop, page_seq,
    CASE
        WHEN ends_chunk THEN 'ended'
        WHEN next_seq IS NULL THEN 'no_page'
        WHEN list_contains(trail, next_seq) THEN 'loop'
    END AS stop_reason
FROM walk
