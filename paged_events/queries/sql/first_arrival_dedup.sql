-- The first delivered copy of every event id.
SELECT event_id, run_id, chunk_no, page_seq, pos, timestamp_ms, payload, count(*) OVER same_id AS copies
FROM event_copies
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY arrival = min(arrival) OVER same_id
