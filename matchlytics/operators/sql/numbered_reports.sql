-- A finish is counted against the starts by a join, not by the running totals that Spark uses.
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_type, player_a, player_b, map_id
        ORDER BY ts, id NULLS FIRST, outcome NULLS FIRST) AS place
    FROM collapse_reports
    WHERE map_id IS NOT NULL
),
starts AS (SELECT * FROM placed WHERE event_type = 'match_start'),
survivors AS (
    SELECT finish.*
    FROM placed finish
    JOIN starts USING (player_a, player_b, map_id, place)
    WHERE finish.event_type = 'match_finish' AND starts.ts <= finish.ts
)
SELECT * EXCLUDE (place), place AS match_no FROM starts
UNION ALL
SELECT * EXCLUDE (place), rank() OVER (PARTITION BY player_a, player_b, map_id ORDER BY place)
FROM survivors
