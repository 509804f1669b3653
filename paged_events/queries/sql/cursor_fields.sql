-- The id, position and expiry in every logged, saved or planned cursor that decodes to a JSON object.
WITH decoded AS (
    SELECT cursor_text, try(decode(from_base64(rpad(bare, ((length(bare) + 3) // 4 * 4)::INTEGER, '=')))) AS text
    FROM (
        SELECT cursor_text, translate(rtrim(cursor_text, '='), '-_', '+/') AS bare
        FROM (
            SELECT request_cursor AS cursor_text FROM http_requests
            UNION SELECT next_cursor FROM worker_checkpoints
            UNION SELECT token FROM time_tokens
        )
        WHERE regexp_full_match(cursor_text, '[A-Za-z0-9+/_-]+={0,2}')
    )
), members AS (
    SELECT cursor_text, m.key,
        if(m.type = 'VARCHAR', m.value ->> '$', NULL) AS string,
        CASE
            WHEN m.type IN ('BIGINT', 'UBIGINT') THEN try_cast(m.value::VARCHAR AS BIGINT)
            WHEN m.type = 'DOUBLE' THEN try_cast(floor(m.value::VARCHAR::DOUBLE) AS BIGINT)
        END AS floored
    FROM decoded, json_each(if(json_valid(text), text, NULL)) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY cursor_text, m.key)
)
SELECT cursor_text,
    max(string) FILTER (key = 'id') AS cursor_id,
    max(floored) FILTER (key = 'ts') AS cursor_ts,
    max(floored) FILTER (key = 'exp') AS expires_ms
FROM members
GROUP BY cursor_text
