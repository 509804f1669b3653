-- Pages streamed in the order in which they landed give the same table as one load of them all.
SELECT * FROM ingest_incremental
