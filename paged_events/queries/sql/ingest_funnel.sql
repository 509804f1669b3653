-- Each run's items by their fate in a load.
WITH fates AS (
    SELECT run_id,
        CASE
            WHEN event_id IS NULL THEN 'rejected'
            WHEN NOT planned THEN 'unplanned'
            WHEN NOT kept THEN 'clipped'
            WHEN event_id IN (SELECT event_id FROM ingested_events) THEN 'already_stored'
            WHEN arrival IN (SELECT arrival FROM first_kept_copies) THEN 'inserted'
            ELSE 'duplicates'
        END AS fate
    FROM page_items
    LEFT JOIN event_copies USING (run_id, chunk_no, page_seq, pos)
)
SELECT run_id, page_count, unreadable_pages, count(fate) AS item_count,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'unplanned') AS unplanned,
    count(*) FILTER (fate = 'clipped') AS clipped,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'duplicates') AS duplicates,
    count(*) FILTER (fate = 'inserted') AS inserted
FROM (
    SELECT run_id, count(*) AS page_count, count(*) FILTER (NOT readable) AS unreadable_pages
    FROM parsed_pages
    GROUP BY run_id
)
LEFT JOIN fates USING (run_id)
GROUP BY ALL
