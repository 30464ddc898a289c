-- A player's results are spelled out as one letter per match.
WITH form AS (
    SELECT user_id, string_agg(CASE outcome WHEN 1 THEN 'W' WHEN 0 THEN 'L' ELSE 'D' END, ''
                               ORDER BY finish_time, start_time, opponent_id, map_id) AS results
    FROM build_user_matches
    GROUP BY user_id
)
SELECT user_id, length(results) AS match_cnt,
       length(list_max(regexp_extract_all(results, 'W*'))) AS longest_win_streak,
       length(list_max(regexp_extract_all(results, 'L*'))) AS longest_loss_streak,
       length(results) - length(rtrim(results, 'W')) AS current_win_streak
FROM form
