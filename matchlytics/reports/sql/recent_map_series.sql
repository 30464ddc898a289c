WITH points AS (
    SELECT map_name, unnest((SELECT list(DISTINCT date) FROM recent_map_counts)) AS date
    FROM (SELECT DISTINCT map_name FROM recent_map_counts)
),
filled AS (
    SELECT points.map_name, points.date, coalesce(arg_min(match_cnt, map_id), 0) AS match_cnt
    FROM points
    LEFT JOIN recent_map_counts counts
      ON counts.date = points.date AND counts.map_name IS NOT DISTINCT FROM points.map_name
    GROUP BY ALL
)
SELECT map_name, list(date ORDER BY date) AS dates, list(match_cnt ORDER BY date) AS match_cnts
FROM filled
GROUP BY map_name
