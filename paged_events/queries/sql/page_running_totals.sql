-- Each page's new events, and its chunk's totals up to it.
SELECT run_id, chunk_no, page_seq, coalesce(added, 0) AS inserted,
    (sum(fetched) OVER so_far)::BIGINT AS fetched_total,
    (sum(coalesce(added, 0)) OVER so_far)::BIGINT AS inserted_total,
    last_value(min_ts IGNORE NULLS) OVER so_far AS last_ts
FROM page_stats
LEFT JOIN (
    SELECT run_id, chunk_no, page_seq, count(*) AS added FROM first_kept_copies WHERE is_new GROUP BY ALL
) USING (run_id, chunk_no, page_seq)
WINDOW so_far AS (PARTITION BY run_id, chunk_no ORDER BY page_seq)
