SELECT report.*, listed.map_id IS NOT NULL AS known_map,
       known_map AND (event_type = 'match_start' OR (outcome IN (0, 0.5, 1)) IS TRUE) AS sound
FROM validate_match_events report
LEFT JOIN map_names listed ON listed.map_id = report.map_id
