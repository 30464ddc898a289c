WITH tallies AS (
    SELECT user_id, map_id AS played_map, count(*) AS played, count(*) FILTER (outcome = 1) AS won
    FROM build_user_matches
    GROUP BY ALL
)
SELECT user_id, sum(played)::BIGINT AS match_cnt, sum(won) / match_cnt AS total_win_ratio,
       first(played_map ORDER BY won / played DESC, played_map) AS map_id,
       max(won / played) AS fav_map_win_ratio
FROM tallies
GROUP BY user_id
