-- Each run's settings after defaults and limits, and why it can't start.
SELECT *,
    CASE
        WHEN run_mode NOT IN ('ingest', 'explore') THEN 'bad_mode'
        WHEN min_timestamp_ms >= max_timestamp_ms THEN 'bad_range'
    END AS error
FROM (
    SELECT run_id,
        coalesce(nullif(run_mode, ''), 'ingest') AS run_mode,
        greatest(coalesce(partition_count, 8), 1) AS partition_count,
        least(greatest(coalesce(batch_size, 5000), 1), 5000) AS batch_size,
        coalesce(min_timestamp_ms, 1766700000000) AS min_timestamp_ms,
        coalesce(max_timestamp_ms, 1769900000000) AS max_timestamp_ms
    FROM ingest_runs
)
