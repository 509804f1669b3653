-- Exact percentiles of each feed's time from event to write.
SELECT feed_id, event_count, event_count - coalesce(len(lags), 0) AS implausible_count,
    lags[(50 * len(lags) + 99) // 100] AS p50_lag_ms,
    lags[(95 * len(lags) + 99) // 100] AS p95_lag_ms,
    lags[-1] AS max_lag_ms
FROM (
    SELECT feed_id, count(*) AS event_count, list(lag_ms ORDER BY lag_ms) FILTER (lag_ms >= 0) AS lags
    FROM (
        SELECT *, if(timestamp_ms >= 0, epoch_us(ingested_at) // 1000 - timestamp_ms, NULL) AS lag_ms
        FROM ingested_events
    )
    GROUP BY feed_id
)
