-- Every day's standings are counted afresh from the map's whole history.
WITH standings AS (
    SELECT day.map_id, day.date, user_id, count(*) FILTER (outcome = 1) / count(*) AS win_ratio
    FROM daily_map_activity day
    JOIN build_user_matches play ON play.map_id = day.map_id AND play.date <= day.date
    GROUP BY ALL
)
SELECT map_id, date, first(user_id ORDER BY win_ratio DESC, user_id) AS user_id
FROM standings
GROUP BY map_id, date
