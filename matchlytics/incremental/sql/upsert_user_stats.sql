WITH final AS (WITH raw_events AS (SELECT * FROM delivered_events) SELECT * FROM {{user_stats_all}})
SELECT final.*, old.total_win_ratio IS NULL AS is_new
FROM final
LEFT JOIN user_stats_all old USING (user_id, username, country)
