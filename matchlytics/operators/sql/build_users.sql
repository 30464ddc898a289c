SELECT id, user_id, username, country, device_os, ts,
       make_timestamp(ts * 1000000)::DATE AS registration_date
FROM validate_events
WHERE event_type = 'registration'
