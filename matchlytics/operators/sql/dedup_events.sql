SELECT DISTINCT ON (id) *
FROM filter_envelope
ORDER BY id, ts, event_type, user_id, event_data
