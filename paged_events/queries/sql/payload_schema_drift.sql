-- The typed top-level fields that don't span all the event days of their feed.
WITH dated AS (
    SELECT *, timestamp_ms // 86400000 - (timestamp_ms % 86400000 < 0)::INTEGER AS day_no FROM payload_values
), spans AS (
    SELECT feed_id, min(day_no) AS feed_first, max(day_no) AS feed_last
    FROM dated
    WHERE depth = 0 AND json_type = 'object'
    GROUP BY feed_id
)
SELECT feed_id, key AS field_name, json_type, min(day_no) AS first_day, max(day_no) AS last_day,
    count(*) AS event_count, first_day > feed_first AS appeared, last_day < feed_last AS vanished
FROM dated
JOIN spans USING (feed_id)
WHERE depth = 1 AND key IS NOT NULL AND json_type <> 'null'
GROUP BY feed_id, key, json_type, feed_first, feed_last
HAVING appeared OR vanished
