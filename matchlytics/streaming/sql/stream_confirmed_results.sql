WITH reports AS (
    SELECT * FROM live_events SEMI JOIN raw_maps USING (map_id)
    WHERE event_type = 'match_finish' AND outcome IN (0, 0.5, 1)
)
SELECT user_id AS player_a, opponent_id AS player_b, map_id, ts AS finish_time, outcome
FROM reports
WHERE user_id < opponent_id
INTERSECT
SELECT opponent_id, user_id, map_id, ts, 1 - outcome FROM reports
