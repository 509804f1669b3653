-- The pages that a restart reads, judged by their checkpoints' bounds, with the events that each adds.
WITH judged AS (
    SELECT run_id, chunk_no, page_seq, start_ms, end_ms, p.next_cursor, min_ts, coalesce(records, 0) AS fetched,
        coalesce(min_ts < start_ms, false) OR NOT has_more OR coalesce(p.next_cursor, '') = '' AS ends_chunk,
        coalesce(
            min(page_seq) FILTER (request_cursor = c.next_cursor) OVER same_chunk,
            min(page_seq) FILTER (request_cursor = t.token AND c.next_cursor IS NOT NULL) OVER same_chunk,
            max(page_seq) FILTER (p.next_cursor = c.next_cursor AND p.next_cursor <> '') OVER same_chunk + 1,
            min(page_seq) OVER same_chunk
        ) AS first_seq
    FROM reconcile_checkpoints c
    JOIN parsed_pages p USING (run_id, chunk_no)
    LEFT JOIN (
        SELECT run_id, chunk_no, page_seq, count(raw_id) AS records, min(timestamp_ms) FILTER (raw_id <> '') AS min_ts
        FROM page_items
        GROUP BY ALL
    ) USING (run_id, chunk_no, page_seq)
    LEFT JOIN time_tokens t ON t.ts = c.last_ts
    WHERE status <> 'completed' AND run_id IN (SELECT run_id FROM valid_ingest_runs)
    WINDOW same_chunk AS (PARTITION BY run_id, chunk_no)
), visited AS (
    SELECT *
    FROM judged
    WHERE page_seq >= first_seq
    QUALIFY (page_seq > min(page_seq) FILTER (ends_chunk) OVER (PARTITION BY run_id, chunk_no)) IS NOT TRUE
), kept AS (
    SELECT *
    FROM visited
    JOIN page_items USING (run_id, chunk_no, page_seq)
    WHERE raw_id <> '' AND timestamp_ms IS NOT NULL
    QUALIFY timestamp_ms < end_ms
        AND min(timestamp_ms) OVER (PARTITION BY run_id, chunk_no, page_seq ORDER BY pos) >= start_ms
), added AS (
    SELECT *
    FROM kept
    WHERE raw_id NOT IN (SELECT event_id FROM ingested_events)
    QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY fetched_at, run_id, chunk_no, page_seq, pos) = 1
)
SELECT visited.*, count(added.raw_id) AS inserted
FROM visited
LEFT JOIN added USING (run_id, chunk_no, page_seq)
GROUP BY ALL
