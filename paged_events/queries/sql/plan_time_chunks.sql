-- Every planned chunk with the token at which its reading begins.
SELECT c.*, t.token AS start_token
FROM chunk_bounds c
JOIN time_tokens t ON t.ts = c.end_ms
