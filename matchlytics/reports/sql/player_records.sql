-- A registered player's matches and favourite map, overall and per system.
SELECT user_id, os_scope, sum(match_cnt) AS played, sum(win_cnt) / played AS total_win_ratio,
       min(map_name) FILTER (map_rank = 1) AS fav_map, max(win_ratio) AS fav_map_win_ratio
FROM map_win_ratios
LEFT JOIN map_names USING (map_id)
GROUP BY user_id, os_scope
