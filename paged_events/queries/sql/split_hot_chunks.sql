-- Each feed's eight equal-width chunks, halved until none is overfull.
WITH RECURSIVE feeds AS (
    SELECT feed_id, list(timestamp_ms) AS times, (count(*) + 7) // 8 AS share,
        min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
    FROM ingested_events
    GROUP BY feed_id
), roots AS (
    SELECT *, unnest(cuts[1:8]) AS start_ms, unnest(cuts[2:9]) AS end_ms
    FROM (
        SELECT *,
            [floor(first_ms + (last_ms - first_ms)::DOUBLE / 8 * i)::BIGINT FOR i IN range(8)] || [last_ms + 1] AS cuts
        FROM feeds
    )
), parts(feed_id, share, start_ms, end_ms, depth, times) AS (
    SELECT feed_id, share, start_ms, end_ms, 0, [t FOR t IN times IF t >= start_ms AND t < end_ms]
    FROM roots
    WHERE start_ms < end_ms
    UNION ALL
    SELECT feed_id, share, low, high, depth + 1, [t FOR t IN times IF t >= low AND t < high]
    FROM (
        SELECT *, unnest([start_ms, middle]) AS low, unnest([middle, end_ms]) AS high
        FROM (SELECT *, start_ms + (end_ms - start_ms) // 2 AS middle FROM parts)
        WHERE len(times) > share AND list_unique(times) > 1
    )
)
SELECT feed_id, start_ms, end_ms, depth, len(times) AS event_count
FROM parts
WHERE len(times) <= share OR list_unique(times) = 1
