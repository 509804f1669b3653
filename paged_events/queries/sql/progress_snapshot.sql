-- Each run's current totals, throughput and workers.
WITH states AS (
    SELECT *
    FROM progress_reports
    QUALIFY row_number() OVER (PARTITION BY run_id, chunk_no ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT run_id,
    coalesce(sum(fetched_count), 0)::BIGINT AS total_fetched,
    coalesce(sum(inserted_count), 0)::BIGINT AS total_inserted,
    count(*) FILTER (status = 'running') AS active_workers,
    coalesce(last_ema, 0) AS throughput_eps,
    if(target > 0, 100 * total_inserted::DOUBLE / target, NULL) AS percent_done,
    if(throughput_eps > 0, greatest(target - total_inserted, 0) / throughput_eps, NULL) AS eta_seconds,
    (epoch_us(max(reported_at)) - epoch_us(started_at)) / 1e6 AS uptime_seconds,
    coalesce(
        list(struct_pack(chunk_no, fetched_count, inserted_count, status) ORDER BY chunk_no)
            FILTER (chunk_no IS NOT NULL),
        []
    ) AS workers
FROM (SELECT *, coalesce(target_events, 3000000) AS target FROM ingest_runs)
LEFT JOIN states USING (run_id)
LEFT JOIN (SELECT run_id, arg_max(ema_eps, tick) AS last_ema FROM progress_log GROUP BY run_id) USING (run_id)
GROUP BY run_id, target, started_at, last_ema
