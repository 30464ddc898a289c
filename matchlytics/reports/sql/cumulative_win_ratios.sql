SELECT day.map_id, day.user_id, day.date,
       min(play.date) FILTER (play.date > day.date) AS valid_to,
       count(*) FILTER (play.date <= day.date) AS match_cnt,
       count(*) FILTER (play.date <= day.date AND outcome = 1) AS win_cnt,
       win_cnt / match_cnt AS win_ratio
FROM (SELECT DISTINCT map_id, user_id, date FROM build_user_matches) day
JOIN build_user_matches play USING (map_id, user_id)
GROUP BY day.map_id, day.user_id, day.date
