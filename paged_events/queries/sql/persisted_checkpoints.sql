-- Each planned chunk's state as saved with its last page that kept events.
SELECT run_id, chunk_no, saved.page_seq AS saved_page_seq, saved.next_cursor, saved.last_ts,
    coalesce(fetched_total, 0) AS fetched_count,
    coalesce(inserted_total - inserted, 0) AS inserted_count,
    'running' AS status,
    truth.fetched_count - coalesce(fetched_total, 0) AS unsaved_fetched,
    truth.inserted_count - coalesce(inserted_total - inserted, 0) AS unsaved_inserted
FROM chunk_progress truth
LEFT JOIN (
    SELECT *
    FROM page_stats
    JOIN page_running_totals USING (run_id, chunk_no, page_seq)
    WHERE kept > 0
    QUALIFY page_seq = max(page_seq) OVER (PARTITION BY run_id, chunk_no)
) saved USING (run_id, chunk_no)
