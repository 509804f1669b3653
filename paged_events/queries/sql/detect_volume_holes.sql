-- The stretches of empty hours in which a feed's daily rhythm lets one expect twenty events.
WITH busy AS (
    SELECT feed_id, timestamp_ms // 3600000 - (timestamp_ms % 3600000 < 0)::INTEGER AS hour_no,
        (hour_no % 24 + 24) % 24 AS hour_of_day, count(*) AS event_count
    FROM ingested_events
    GROUP BY ALL
), holes AS (
    SELECT feed_id, hour_no + 1 AS first_hour, lead(hour_no) OVER (PARTITION BY feed_id ORDER BY hour_no) AS next_hour,
        count(DISTINCT hour_no - hour_of_day) OVER (PARTITION BY feed_id) AS active_days
    FROM busy
    QUALIFY next_hour > first_hour
), weighed AS (
    SELECT holes.*,
        sum(event_count * ((next_hour - first_hour + 23 - ((hour_of_day - first_hour) % 24 + 24) % 24) // 24)) AS weight
    FROM holes
    JOIN busy USING (feed_id)
    GROUP BY ALL
)
SELECT feed_id, first_hour * 3600000 AS start_ms, next_hour * 3600000 AS end_ms,
    weight::DOUBLE / active_days AS expected_events
FROM weighed
WHERE weight >= 20 * active_days
