-- Each run's state, starts, warnings and errors.
WITH members AS (
    SELECT *,
        list_where(line -> '$.*', [key = 'level' FOR key IN json_keys(line)])[-1] AS level,
        list_where(line -> '$.*', [key = 'msg' FOR key IN json_keys(line)])[-1] ->> '$' AS msg
    FROM (SELECT DISTINCT log_id, run_id, if(json_valid(log_line), log_line, NULL) AS line FROM service_logs)
), classified AS (
    SELECT *, try_cast(level::VARCHAR AS DOUBLE) AS severity,
        CASE msg
            WHEN 'run started' THEN 'running'
            WHEN 'stop requested' THEN 'stopped'
            WHEN 'run complete' THEN 'complete'
            WHEN 'run failed' THEN 'failed'
        END AS new_state
    FROM members
)
SELECT run_id, count(*) AS line_count,
    count(*) FILTER (json_type(line) IS DISTINCT FROM 'OBJECT') AS bad_lines,
    count(*) FILTER (severity >= 40 AND severity < 50) AS warning_count,
    count(*) FILTER (severity >= 50) AS error_count,
    count(*) FILTER (msg = 'run started') AS start_count,
    coalesce(last(new_state ORDER BY log_id) FILTER (new_state IS NOT NULL), 'unknown') AS state
FROM classified
GROUP BY run_id
