WITH final AS (WITH raw_events AS (SELECT * FROM delivered_events) SELECT * FROM {{map_stats}})
SELECT final.*, old.match_cnt AS old_match_cnt
FROM final
LEFT JOIN map_stats old USING (map_id, date)
