-- Each worker's smoothed fetch time and write time.
SELECT run_id, chunk_no, count(*) AS reports,
    list_reduce(
        list(fetch_ms::DOUBLE ORDER BY reported_at, report_id) FILTER (fetch_ms IS NOT NULL),
        lambda average, ms: average + 0.2 * (ms - average)
    ) AS fetch_ms_ema,
    list_reduce(
        list(db_tx_ms::DOUBLE ORDER BY reported_at, report_id) FILTER (db_tx_ms IS NOT NULL),
        lambda average, ms: average + 0.2 * (ms - average)
    ) AS db_tx_ms_ema
FROM (SELECT DISTINCT * FROM progress_reports)
GROUP BY run_id, chunk_no
