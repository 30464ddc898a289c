WITH adjacent AS (
    SELECT player_a, player_b, map_id, lag(ts) OVER series AS start_time, ts AS finish_time, outcome
    FROM collapse_reports
    WHERE map_id IS NOT NULL
    WINDOW series AS (PARTITION BY player_a, player_b, map_id
                      ORDER BY ts, event_type DESC, id NULLS FIRST, outcome NULLS FIRST)
    QUALIFY event_type = 'match_finish' AND lag(event_type) OVER series = 'match_start'
)
SELECT adjacent.*, model.duration IS NOT NULL AS in_model
FROM adjacent
LEFT JOIN build_matches model USING (player_a, player_b, map_id, start_time, finish_time)
WHERE finish_time - start_time <= 3600
