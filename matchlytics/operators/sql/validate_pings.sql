SELECT id, ts, event_type, user_id, device_os, state
FROM validate_events
WHERE event_type = 'session_ping'
