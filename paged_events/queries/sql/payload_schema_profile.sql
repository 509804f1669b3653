-- Every path and type in the payloads.
SELECT path, json_type, count(DISTINCT event_id) AS event_count, count(DISTINCT feed_id) AS feed_count
FROM payload_values
GROUP BY path, json_type
