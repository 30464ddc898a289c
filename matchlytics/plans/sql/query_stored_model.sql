SELECT map_id, map_name,
       (SELECT count(*) FROM build_matches WHERE map_id = map.map_id) AS match_cnt,
       (SELECT count(DISTINCT user_id) FROM build_user_matches JOIN build_users USING (user_id)
        WHERE map_id = map.map_id) AS registered_cnt,
       (SELECT count(DISTINCT session_id) FROM attribute_sessions
        WHERE map_id = map.map_id) AS session_cnt,
       (SELECT coalesce(sum(duration), 0)::BIGINT FROM build_sessions
        WHERE session_id IN (SELECT session_id FROM attribute_sessions WHERE map_id = map.map_id)
       ) AS session_playtime,
       (SELECT count(*) FROM user_stats_all WHERE fav_map = map.map_name) AS favourite_cnt,
       (SELECT best_player_username FROM map_stats WHERE map_id = map.map_id
        ORDER BY date DESC LIMIT 1) AS best_player_username
FROM map_names map
