SELECT map_id, map_name, make_timestamp(ts * 1000000)::DATE AS date,
       count(DISTINCT (list_sort([user_id, opponent_id]), ts)) AS finish_cnt,
       list_unique(list(user_id) || list(opponent_id))::BIGINT AS player_cnt
FROM live_events
JOIN map_names USING (map_id)
WHERE event_type = 'match_finish' AND opponent_id <> user_id
GROUP BY ALL
