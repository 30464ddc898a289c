WITH calendar AS (
    SELECT map_id,
           unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY)
                   FROM build_matches))::DATE AS date
    FROM map_names
),
filled AS (
    SELECT map_id, date, coalesce(match_cnt, 0) AS match_cnt
    FROM calendar
    LEFT JOIN daily_map_activity USING (map_id, date)
)
SELECT day.*, avg(earlier.match_cnt) FILTER (earlier.date > day.date - 7) AS avg_7d,
       day.match_cnt - max(earlier.match_cnt) FILTER (earlier.date = day.date - 7) AS week_change,
       day.match_cnt / nullif(sum(day.match_cnt) OVER (PARTITION BY day.date), 0) AS share
FROM filled day
JOIN filled earlier
  ON earlier.map_id = day.map_id AND earlier.date BETWEEN day.date - 7 AND day.date
GROUP BY day.map_id, day.date, day.match_cnt
