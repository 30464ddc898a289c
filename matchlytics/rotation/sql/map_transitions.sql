SELECT map_id AS from_map_id, next_map_id AS to_map_id, count(*) AS transition_cnt,
       count(DISTINCT user_id) AS player_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY map_id) AS share
FROM plays_with_next_map
WHERE next_map_id IS NOT NULL
GROUP BY map_id, next_map_id
