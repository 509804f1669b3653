-- The distinct pages by shape and top-level keys.
SELECT shape,
    coalesce(array_to_string(list_sort(list_distinct(json_keys(if(json_valid(body), body, NULL)))), ', '), '')
        AS top_keys,
    count(*) AS page_count, count(DISTINCT feed_id) AS feed_count, sum(item_count)::BIGINT AS item_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM parsed_pages
GROUP BY ALL
