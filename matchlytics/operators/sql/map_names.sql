SELECT map_id, min(map_name) AS map_name FROM raw_maps WHERE map_id IS NOT NULL GROUP BY map_id
