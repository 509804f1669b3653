-- Every event row of every distinct write task.
SELECT task_id, feed_id, committed, generate_subscripts(event_rows, 1) AS pos, unnest(sound) AS sound,
    unnest(event_rows, max_depth := 2)
FROM checked_tasks
