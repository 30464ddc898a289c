WITH requests AS (
    SELECT *, (SELECT min(map_id) FROM raw_maps WHERE raw_maps.map_name = saved.map_name) AS map_id
    FROM report_requests saved
    WHERE report_name = 'map_stats'
)
SELECT request_id, true AS map_found, date, avg_playtime, best_player_username, match_cnt
FROM requests
JOIN map_stats USING (map_id)
WHERE (date::VARCHAR >= nullif(date_from, '')) IS NOT FALSE
  AND (date::VARCHAR <= nullif(date_to, '')) IS NOT FALSE
UNION ALL BY NAME
SELECT request_id, false AS map_found FROM requests WHERE map_id IS NULL
