-- Each worker's last sample.
SELECT run_id, chunk_no, count(*) OVER (PARTITION BY run_id, chunk_no) AS sample_count,
    reported_at, inserted_count, ema_eps
FROM rate_samples
QUALIFY row_number() OVER (PARTITION BY run_id, chunk_no ORDER BY reported_at DESC, report_id DESC) = 1
