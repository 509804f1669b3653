-- Every distinct write task, with whether each of its rows, and so the task, can be stored.
SELECT *,
    [r.event_id IS NOT NULL AND r.timestamp_ms IS NOT NULL AND json_valid(r.payload) IS TRUE FOR r IN event_rows]
        AS sound,
    NOT list_contains(sound, false) AS committed
FROM (SELECT DISTINCT * FROM write_tasks)
