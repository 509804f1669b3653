-- The event table after a first load.
SELECT event_id, feed_id, timestamp_ms, payload FROM first_kept_copies
