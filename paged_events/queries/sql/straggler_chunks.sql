-- Each worker's duration against its run's lower median.
WITH timed AS (
    SELECT *, epoch_us(reported_at) // 1000 - epoch_us(started_at) // 1000 AS elapsed_ms,
        elapsed_ms - lag(elapsed_ms, 1, 0) OVER (PARTITION BY run_id, chunk_no ORDER BY reported_at, report_id)
            AS silence_ms
    FROM (SELECT DISTINCT * FROM progress_reports)
    JOIN ingest_runs USING (run_id)
), workers AS (
    SELECT run_id, chunk_no, last(status ORDER BY reported_at, report_id) AS status,
        last(elapsed_ms ORDER BY reported_at, report_id) AS duration_ms, max(silence_ms) AS longest_silence_ms
    FROM timed
    GROUP BY run_id, chunk_no
)
SELECT *, list_sort(list(duration_ms) OVER same_run)[(count(*) OVER same_run + 1) // 2] AS run_median_ms,
    duration_ms > 2 * run_median_ms AS is_straggler
FROM workers
WINDOW same_run AS (PARTITION BY run_id)
