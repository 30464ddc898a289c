SELECT row_number() OVER (ORDER BY date DESC) AS row_no, * EXCLUDE (map_id)
FROM map_stats
WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-04-06'
  AND map_id = (SELECT first(map_id ORDER BY map_name, map_id)
                FROM raw_maps
                WHERE map_id IS NOT NULL AND map_name IS NOT NULL)
