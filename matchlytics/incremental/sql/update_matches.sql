WITH final AS (WITH raw_events AS (SELECT * FROM delivered_events) SELECT * FROM {{build_matches}})
SELECT player_a, player_b, map_id, start_time, final.finish_time, final.outcome,
       old.finish_time AS old_finish_time, old.outcome AS old_outcome,
       CASE WHEN old.date IS NULL THEN 'inserted' WHEN final.date IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind
FROM final
FULL JOIN build_matches old USING (player_a, player_b, map_id, start_time)
WHERE final.finish_time IS DISTINCT FROM old.finish_time
   OR final.outcome IS DISTINCT FROM old.outcome
