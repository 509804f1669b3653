-- The half-open bounds of every planned chunk.
SELECT run_id, chunk_no, start_ms,
    coalesce(lead(start_ms) OVER (PARTITION BY run_id ORDER BY chunk_no), max_timestamp_ms + 1) AS end_ms
FROM (
    SELECT run_id, i::INTEGER AS chunk_no, max_timestamp_ms,
        (max_timestamp_ms - min_timestamp_ms)::DOUBLE / partition_count AS width,
        floor(min_timestamp_ms + width * i)::BIGINT AS start_ms
    FROM (SELECT *, unnest(range(partition_count)) AS i FROM valid_ingest_runs)
)
