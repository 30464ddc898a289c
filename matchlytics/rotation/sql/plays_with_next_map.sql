SELECT *, lead(map_id) OVER (
    PARTITION BY session_id ORDER BY finish_time, start_time, opponent_id, map_id) AS next_map_id
FROM attribute_sessions
