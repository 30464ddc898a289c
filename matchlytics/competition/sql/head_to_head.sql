WITH totals AS (SELECT user_id, count(*) AS played FROM build_user_matches GROUP BY user_id)
SELECT player_a, player_b, count(*) AS match_cnt, count(*) FILTER (outcome = 1) AS a_wins,
       count(*) FILTER (outcome = 0) AS b_wins, match_cnt - a_wins - b_wins AS draws,
       count(DISTINCT map_id) AS map_cnt, avg(duration) AS avg_duration,
       max(finish_time) AS last_finish_time,
       match_cnt / a.played AS a_share, match_cnt / b.played AS b_share
FROM build_matches
JOIN totals a ON a.user_id = player_a
JOIN totals b ON b.user_id = player_b
GROUP BY player_a, player_b, a.played, b.played
