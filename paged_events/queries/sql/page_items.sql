-- Every item of every distinct page, with its string id and the reading of its timestamp.
WITH placed AS (
    SELECT run_id, chunk_no, page_seq, (generate_subscripts(items, 1) - 1)::INTEGER AS pos,
        feed_id, fetched_at, unnest(items) AS item
    FROM parsed_pages
), picked AS (
    SELECT *,
        list_where(item -> '$.*', [key = 'id' FOR key IN json_keys(item)])[-1] AS id,
        list_where(item -> '$.*', [key = 'timestamp' FOR key IN json_keys(item)])[-1] AS stamp
    FROM placed
), matched AS (
    SELECT *,
        if(json_type(stamp) = 'VARCHAR', stamp ->> '$', NULL) AS text,
        regexp_extract(text,
            '^(\d{4})-(\d\d)(?:-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|([+-])(\d\d):(\d\d))?)?)?$',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zh', 'zm']) AS iso,
        regexp_extract(text,
            '^(?:[A-Za-z]{3}, )?(\d\d?) ([A-Za-z]{3}) (\d{4}) (\d\d):(\d\d):(\d\d)() (?:GMT|([+-])(\d\d)(\d\d))$',
            ['d', 'mo', 'y', 'h', 'mi', 's', 'fraction', 'sign', 'zh', 'zm']) AS rfc,
        CASE
            WHEN json_type(stamp) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN regexp_full_match(text, '[0-9]+') THEN 'digits'
            WHEN iso['y'] <> '' THEN 'iso'
            WHEN rfc['y'] <> '' THEN 'rfc'
        END AS looks_like,
        CASE looks_like WHEN 'iso' THEN iso WHEN 'rfc' THEN rfc END AS t
    FROM picked
), fields AS (
    SELECT *,
        if(looks_like IN ('number', 'digits'), floor((stamp ->> '$')::DOUBLE), NULL) AS number,
        coalesce(try_cast(t.mo AS INTEGER), list_position(
            ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], t.mo)) AS month_no,
        ('0' || t.h)::BIGINT AS h, ('0' || t.mi)::BIGINT AS mi, ('0' || t.s)::BIGINT AS s,
        ('0' || t.zh)::BIGINT AS zh, ('0' || t.zm)::BIGINT AS zm
    FROM matched
)
SELECT run_id, chunk_no, page_seq, pos, feed_id, fetched_at, item,
    if(json_type(id) = 'VARCHAR', id ->> '$', NULL) AS raw_id,
    CASE
        WHEN number IS NOT NULL THEN try_cast(if(number < 1e12, number * 1000, number) AS BIGINT)
        WHEN greatest(h, zh) < 24 AND greatest(mi, s, zm) < 60 THEN
            epoch_ms(try(make_date(t.y::INTEGER, month_no, coalesce(try_cast(t.d AS INTEGER), 1))))
            + ((h * 60 + mi - if(t.sign = '-', -1, 1) * (zh * 60 + zm)) * 60 + s) * 1000
            + rpad(t.fraction, 3, '0')::INTEGER
    END AS timestamp_ms,
    CASE
        WHEN timestamp_ms IS NOT NULL THEN looks_like
        WHEN number IS NOT NULL THEN 'out_of_range'
        ELSE 'invalid'
    END AS form
FROM fields
