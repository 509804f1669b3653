-- The first kept copy of every event id, and whether the event table lacks that id.
SELECT *, event_id NOT IN (SELECT event_id FROM ingested_events) AS is_new
FROM event_copies
WHERE kept
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
