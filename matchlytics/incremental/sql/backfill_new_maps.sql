WITH merged AS (
    SELECT map_id, coalesce(min(edition.map_name), old.map_name) AS new_name,
           CASE WHEN old.map_id IS NULL THEN 'added'
                WHEN new_name IS DISTINCT FROM old.map_name THEN 'renamed'
                ELSE 'unchanged' END AS change_kind
    FROM next_catalog_edition edition
    FULL JOIN map_names old USING (map_id)
    WHERE map_id IS NOT NULL
    GROUP BY map_id, old.map_id, old.map_name
),
final AS (
    WITH raw_maps AS (SELECT map_id, new_name AS map_name FROM merged)
    SELECT * FROM {{build_matches}}
)
SELECT map_id, new_name AS map_name, change_kind,
       (SELECT count(*) FROM build_matches old WHERE old.map_id = merged.map_id) AS old_match_cnt,
       (SELECT count(*) FROM final WHERE final.map_id = merged.map_id) AS match_cnt
FROM merged
