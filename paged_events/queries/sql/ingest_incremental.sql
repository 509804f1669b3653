-- The existing event table after loading the landed pages.
SELECT event_id, feed_id, timestamp_ms, payload, false AS is_new FROM ingested_events
UNION ALL
SELECT event_id, feed_id, timestamp_ms, payload, true FROM first_kept_copies WHERE is_new
