SELECT id, ts, event_type, user_id, username, country, device_os
FROM validate_events
WHERE event_type = 'registration'
