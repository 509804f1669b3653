-- The event table's row count at each poll, five seconds apart, that sees it grow.
SELECT poll_at, count(*) AS added, (sum(count(*)) OVER (ORDER BY poll_at))::BIGINT AS total
FROM (
    SELECT ingested_at + to_microseconds((5000000 - epoch_us(ingested_at) % 5000000) % 5000000) AS poll_at
    FROM ingested_events
)
GROUP BY poll_at
