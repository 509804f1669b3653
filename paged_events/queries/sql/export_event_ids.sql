-- Every stored id with its place in byte order.
SELECT event_id, row_number() OVER (ORDER BY encode(event_id)) AS id_no FROM ingested_events
