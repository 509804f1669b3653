-- The event table by UTC day of event time.
SELECT timestamp_ms // 86400000 - (timestamp_ms % 86400000 < 0)::INTEGER AS event_day,
    count(*) AS event_count, count(DISTINCT feed_id) AS feed_count,
    min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts, sum(strlen(payload))::BIGINT AS payload_bytes
FROM ingested_events
GROUP BY event_day
