SELECT id, ts, event_type, user_id, event_data
FROM raw_events
WHERE event_type IN ('registration', 'session_ping', 'match_start', 'match_finish')
  AND NOT (ts IS NULL OR user_id IS NULL OR event_data IS NULL)
