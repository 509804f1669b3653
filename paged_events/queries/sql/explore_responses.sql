-- What each probe returned.
SELECT probe_id, run_id, endpoint, status,
    if(status BETWEEN 200 AND 299, 'ok', 'error') AS outcome,
    CASE
        WHEN outcome = 'error' THEN NULL
        WHEN NOT claims_json THEN 'text'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value))
    END AS body_kind,
    if(body_kind = 'object',
        coalesce(array_to_string(list_filter(keys, lambda key, i: list_position(keys, key) = i), ', '), ''), NULL
    ) AS top_keys
FROM (
    SELECT *, contains(content_type, 'application/json') IS TRUE AS claims_json,
        if(json_valid(body), body, NULL) AS value, json_keys(value) AS keys,
        if(claims_json AND value IS NULL, 0, http_status) AS status
    FROM probe_responses
)
