-- Each run's totals and throughput at every tick of 15 seconds that sees a new report.
WITH RECURSIVE seen AS (
    SELECT *, greatest(ceil((epoch_us(reported_at) - epoch_us(started_at)) / 15e6), 1)::BIGINT AS first_tick
    FROM progress_reports
    JOIN ingest_runs USING (run_id)
), states AS (
    SELECT *
    FROM (SELECT DISTINCT run_id, first_tick AS tick FROM seen)
    JOIN seen USING (run_id)
    WHERE first_tick <= tick
    QUALIFY row_number() OVER (PARTITION BY run_id, tick, chunk_no ORDER BY reported_at DESC, report_id DESC) = 1
), totals AS (
    SELECT run_id, tick, sum(inserted_count)::BIGINT AS total_inserted,
        count(*) FILTER (status = 'running') AS active_workers,
        (total_inserted - lag(total_inserted, 1, 0) OVER in_order) / 15 AS instant_eps,
        row_number() OVER in_order AS line_no
    FROM states
    GROUP BY run_id, tick
    WINDOW in_order AS (PARTITION BY run_id ORDER BY tick)
), smoothed(run_id, line_no, tick, ema) AS (
    SELECT run_id, line_no, tick, if(tick = 1, instant_eps, 0.2 * instant_eps) FROM totals WHERE line_no = 1
    UNION ALL
    SELECT run_id, line_no, tick, idled + 0.2 * (instant_eps - idled)
    FROM (
        SELECT t.*, s.ema * pow(0.8, t.tick - s.tick - 1) AS idled
        FROM smoothed s
        JOIN totals t ON t.run_id = s.run_id AND t.line_no = s.line_no + 1
    )
)
SELECT run_id, tick, total_inserted, active_workers, instant_eps,
    if(abs(ema) <= 1e-9, 0, ema) AS ema_eps,
    if(ema_eps > 0, greatest(coalesce(target_events, 3000000) - total_inserted, 0) / ema_eps, NULL) AS eta_seconds
FROM totals
JOIN smoothed USING (run_id, tick)
JOIN ingest_runs USING (run_id)
