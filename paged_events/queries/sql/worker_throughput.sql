-- Each worker's insert rate and its moving average at every sample.
SELECT report_id, run_id, chunk_no, instant_eps, ema_eps FROM rate_samples
