-- The stretches of each feed's wanted time that no checkpoint covers.
WITH wanted AS (
    SELECT feed_id, min(min_timestamp_ms) AS first_ms, max(max_timestamp_ms) + 1 AS beyond_ms
    FROM valid_ingest_runs
    GROUP BY feed_id
), covered AS (
    SELECT feed_id, if(status = 'completed', start_ms, greatest(start_ms, last_ts + 1)) AS from_ms, end_ms
    FROM worker_checkpoints
    JOIN valid_ingest_runs USING (run_id)
    WHERE (status = 'completed' OR last_ts IS NOT NULL) AND from_ms < end_ms
)
SELECT feed_id, at_ms AS gap_start_ms,
    least(beyond_ms, (SELECT min(from_ms) FROM covered c WHERE c.feed_id = w.feed_id AND from_ms > at_ms)) AS gap_end_ms
FROM wanted w
JOIN (SELECT feed_id, first_ms AS at_ms FROM wanted UNION SELECT feed_id, end_ms FROM covered) USING (feed_id)
WHERE at_ms >= first_ms AND at_ms < beyond_ms
    AND NOT EXISTS (FROM covered c WHERE c.feed_id = w.feed_id AND from_ms <= at_ms AND at_ms < end_ms)
