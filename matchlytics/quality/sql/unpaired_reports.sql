WITH used AS (
    SELECT * EXCLUDE (match_no)
    FROM numbered_reports
    QUALIFY count(*) OVER (PARTITION BY player_a, player_b, map_id, match_no) = 2
)
SELECT *, CASE WHEN map_id IS NULL THEN 'no_map'
               WHEN event_type = 'match_finish' THEN 'orphan_finish'
               ELSE 'unfinished_start' END AS reason
FROM (SELECT * FROM collapse_reports EXCEPT SELECT * FROM used)
