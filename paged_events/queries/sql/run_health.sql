-- Each run's snapshot in short, with times and rates as whole numbers.
SELECT run_id, floor(uptime_seconds + 0.5)::BIGINT AS uptime_seconds, total_inserted,
    floor(throughput_eps + 0.5)::BIGINT AS throughput_eps, active_workers
FROM progress_snapshot
