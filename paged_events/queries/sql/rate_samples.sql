-- Every report from which a rate is taken, with that rate and its moving average.
SELECT *, if(abs(ema) <= 1e-9, 0, ema) AS ema_eps
FROM (
    SELECT *,
        list_reduce(
            list(instant_eps) OVER (PARTITION BY run_id, chunk_no ORDER BY reported_at, report_id),
            lambda average, rate: average + 0.2 * (rate - average)
        ) AS ema
    FROM (
        SELECT *,
            (inserted_count - lag(inserted_count, 1, 0) OVER in_order) / greatest(
                (epoch_us(reported_at) - epoch_us(coalesce(lag(reported_at) OVER in_order, started_at))) / 1e6, 0.001
            ) AS instant_eps
        FROM (SELECT DISTINCT * FROM progress_reports)
        JOIN ingest_runs USING (run_id)
        WHERE epoch_us(reported_at) - epoch_us(started_at) >= 1000000
        WINDOW in_order AS (PARTITION BY run_id, chunk_no ORDER BY reported_at, report_id)
    )
)
