WITH plays AS (
    SELECT play.*, country, attributed.device_os
    FROM build_user_matches play
    LEFT JOIN attribute_sessions attributed USING (user_id, opponent_id, map_id, start_time)
    LEFT JOIN first_registrations USING (user_id)
)
SELECT grouping(country, device_os, map_id) AS rollup_level, country, device_os, map_id,
       count(*) AS play_cnt, count(DISTINCT user_id) AS player_cnt,
       count(*) FILTER (outcome = 1) / count(*) AS win_ratio,
       avg(finish_time - start_time) AS avg_duration
FROM plays
GROUP BY CUBE (country, device_os, map_id)
HAVING play_cnt > 0
