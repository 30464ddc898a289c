-- The log once every delivery is in.
SELECT * FROM raw_events UNION ALL BY NAME SELECT * FROM event_batches
