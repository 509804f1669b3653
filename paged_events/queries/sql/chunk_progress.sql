-- Each planned chunk's state after its last landed page.
SELECT run_id, chunk_no, count(page_seq) OVER (PARTITION BY run_id, chunk_no) AS pages, next_cursor, last_ts,
    coalesce(fetched_total, 0) AS fetched_count, coalesce(inserted_total, 0) AS inserted_count,
    if(ends_chunk, 'completed', 'running') AS status
FROM chunk_bounds
LEFT JOIN page_stats USING (run_id, chunk_no)
LEFT JOIN page_running_totals USING (run_id, chunk_no, page_seq)
QUALIFY row_number() OVER (PARTITION BY run_id, chunk_no ORDER BY page_seq DESC) = 1
