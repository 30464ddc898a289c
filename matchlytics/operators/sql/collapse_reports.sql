SELECT event_type, least(user_id, opponent_id) AS player_a,
       greatest(user_id, opponent_id) AS player_b, map_id, ts,
       if(user_id < opponent_id, outcome, 1 - outcome) AS outcome, min(id) AS id
FROM repair_reports
GROUP BY ALL
