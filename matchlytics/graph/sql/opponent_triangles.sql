WITH links AS (SELECT DISTINCT user_id, opponent_id FROM build_user_matches),
corners AS (
    SELECT one.user_id, count(*) AS triangles
    FROM links one
    JOIN links across ON across.user_id = one.opponent_id AND across.user_id < across.opponent_id
    JOIN links other ON other.user_id = one.user_id AND other.opponent_id = across.opponent_id
    GROUP BY one.user_id
)
SELECT user_id, count(*) AS opponent_cnt, coalesce(triangles, 0) AS triangle_cnt,
       2 * triangle_cnt / nullif(opponent_cnt * (opponent_cnt - 1), 0) AS clustering
FROM links
LEFT JOIN corners USING (user_id)
GROUP BY user_id, triangles
