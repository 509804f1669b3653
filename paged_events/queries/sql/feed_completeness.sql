-- Each feed's stored and pending events against its source's last reported total.
SELECT feed_id,
    (SELECT count(*) FROM ingested_events e WHERE e.feed_id = f.feed_id) AS stored_count,
    (SELECT count(*) FROM first_kept_copies e WHERE e.feed_id = f.feed_id AND is_new) AS pending_count,
    reported_total,
    reported_total - (SELECT count(*) FROM ingest_incremental e WHERE e.feed_id = f.feed_id) AS shortfall
FROM (SELECT feed_id FROM raw_pages UNION SELECT feed_id FROM ingested_events) f
LEFT JOIN (
    SELECT feed_id, last(total ORDER BY fetched_at, run_id, chunk_no, page_seq) AS reported_total
    FROM parsed_pages
    WHERE total IS NOT NULL
    GROUP BY feed_id
) USING (feed_id)
