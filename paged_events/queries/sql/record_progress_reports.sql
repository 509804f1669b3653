-- The reports of a restart: one per page read, and one more after a page that ends its chunk.
WITH totals AS (
    SELECT run_id, chunk_no, ends_chunk, row_number() OVER so_far AS report_no,
        (fetched_count + sum(fetched) OVER so_far)::BIGINT AS fetched_count,
        (inserted_count + sum(inserted) OVER so_far)::BIGINT AS inserted_count
    FROM resumed_pages
    JOIN reconcile_checkpoints USING (run_id, chunk_no)
    WINDOW so_far AS (PARTITION BY run_id, chunk_no ORDER BY page_seq)
)
SELECT run_id, chunk_no, report_no, fetched_count, inserted_count, 'running' AS status FROM totals
UNION ALL
SELECT run_id, chunk_no, report_no + 1, fetched_count, inserted_count, 'completed' FROM totals WHERE ends_chunk
