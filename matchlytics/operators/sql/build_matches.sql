SELECT player_a, player_b, map_id, opening.ts AS start_time, finish.ts AS finish_time,
       finish.outcome, make_timestamp(finish.ts * 1000000)::DATE AS date,
       finish.ts - opening.ts AS duration
FROM numbered_reports opening
JOIN numbered_reports finish USING (player_a, player_b, map_id, match_no)
WHERE opening.event_type = 'match_start' AND finish.event_type = 'match_finish'
