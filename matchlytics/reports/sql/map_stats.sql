SELECT map_id, date, avg_playtime, username AS best_player_username, match_cnt
FROM daily_map_activity
JOIN best_player_to_date USING (map_id, date)
LEFT JOIN first_registrations USING (user_id)
