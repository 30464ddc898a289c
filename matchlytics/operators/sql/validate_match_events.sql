SELECT id, ts, event_type, user_id, opponent_id, map_id, outcome
FROM validate_events
WHERE event_type IN ('match_start', 'match_finish')
