SELECT map_id, date, avg(duration) AS avg_playtime, count(*) AS match_cnt
FROM build_matches
GROUP BY ALL
