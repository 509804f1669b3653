-- Every distinct page with its shape, its items and its paging fields. Of repeated keys the last wins.
WITH RECURSIVE landed AS (
    SELECT DISTINCT * FROM raw_pages
), members(run_id, chunk_no, page_seq, path, value) AS (
    SELECT run_id, chunk_no, page_seq, []::VARCHAR[], if(json_valid(body), body, NULL)::JSON FROM landed
    UNION ALL
    SELECT run_id, chunk_no, page_seq, list_append(path, keys[i]), children[i]
    FROM (
        SELECT *, json_keys(value) AS keys, value -> '$.*' AS children, generate_subscripts(json_keys(value), 1) AS i
        FROM members
    )
    WHERE NOT list_contains(keys[i + 1:], keys[i])
), shaped AS (
    SELECT run_id, chunk_no, page_seq,
        map(list(path), list(value)) AS found,
        CASE
            WHEN found[[]] IS NULL THEN 'unparseable'
            WHEN json_type(found[['data', 'data']]) = 'ARRAY' THEN 'nested'
            WHEN json_type(found[['data']]) IS DISTINCT FROM 'ARRAY' THEN 'unknown'
            WHEN json_type(found[['pagination']]) = 'OBJECT' THEN 'paginated'
            ELSE 'flat'
        END AS shape
    FROM members
    GROUP BY run_id, chunk_no, page_seq
), opened AS (
    SELECT *,
        shape IN ('nested', 'paginated', 'flat') AS readable,
        if(shape = 'nested', ['data'], []) AS root,
        if(shape = 'flat', root, root || ['pagination']) AS paging,
        if(readable, found[root || ['data']] -> '$[*]', []) AS items,
        if(readable, found[paging || ['hasMore']], NULL) AS more,
        if(readable, found[paging || ['nextCursor']], NULL) AS next,
        if(readable, found[root || ['meta', 'total']], NULL) AS reported
    FROM shaped
)
SELECT landed.*, shape, readable, items, len(items) AS item_count,
    coalesce(more::VARCHAR NOT IN ('null', 'false', '""', '0', '-0', '0.0', '-0.0'), false) AS has_more,
    if(json_type(next) = 'VARCHAR', next ->> '$', NULL) AS next_cursor,
    if(try_cast(reported::VARCHAR AS DOUBLE) % 1 = 0, try_cast(reported::VARCHAR AS BIGINT), NULL) AS total
FROM opened
JOIN landed USING (run_id, chunk_no, page_seq)
