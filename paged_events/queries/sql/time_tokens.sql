-- The token of every time from which a chunk may be read.
SELECT ts,
    rtrim(translate(base64(encode(
        '{"id":"00000000-0000-0000-0000-000000000000","ts":' || ts || ',"v":2,"exp":4102444800000}'
    )), '+/', '-_'), '=') AS token
FROM (
    SELECT end_ms AS ts FROM chunk_bounds
    UNION SELECT end_ms FROM worker_checkpoints
    UNION SELECT last_ts FROM worker_checkpoints
)
