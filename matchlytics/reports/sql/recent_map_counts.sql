SELECT row_number() OVER (ORDER BY date, map_name NULLS FIRST, map_id) AS row_no,
       map_id, map_name, date, match_cnt
FROM daily_map_activity
JOIN map_names USING (map_id)
WHERE (SELECT max(date) FROM build_matches) - date < 7
