-- Every value in every stored payload, with its path and type. Of repeated keys the last wins.
WITH RECURSIVE walked(event_id, depth, key, path, value) AS (
    SELECT event_id, 0, NULL::VARCHAR, '$', if(json_valid(payload), payload, NULL)::JSON FROM ingested_events
    UNION ALL
    SELECT event_id, depth + 1, keys[i],
        path || '/' || coalesce(replace(replace(keys[i], '~', '~0'), '/', '~1'), '*'), children[i]
    FROM (
        SELECT *, generate_subscripts(children, 1) AS i
        FROM (SELECT *, json_keys(value) AS keys, (value -> '$.*') || (value -> '$[*]') AS children FROM walked)
    )
    WHERE list_contains(keys[i + 1:], keys[i]) IS NOT TRUE
)
SELECT event_id, feed_id, timestamp_ms, depth, key, path,
    CASE
        WHEN value IS NULL THEN 'invalid'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value))
    END AS json_type
FROM walked
JOIN ingested_events USING (event_id)
