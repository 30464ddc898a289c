SELECT unnest([player_a, player_b]) AS user_id, unnest([player_b, player_a]) AS opponent_id,
       map_id, start_time, finish_time,
       unnest([outcome, if(outcome IN (0, 1), 1 - outcome, 0.5)]) AS outcome, date
FROM build_matches
