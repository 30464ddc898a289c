SELECT map_id, device_os,
       CASE outcome WHEN 1 THEN 'win' WHEN 0 THEN 'loss' ELSE 'draw' END AS match_result,
       count(*) AS play_cnt, count(*) - count(next_map_id) AS last_cnt,
       last_cnt / play_cnt AS quit_ratio
FROM plays_with_next_map
GROUP BY 1, 2, 3
