WITH days AS (
    SELECT *, rank() OVER (PARTITION BY map_id ORDER BY date)
            - rank() OVER (PARTITION BY map_id, user_id ORDER BY date) AS days_led_by_others
    FROM best_player_to_date
)
SELECT map_id, rank() OVER (PARTITION BY map_id ORDER BY min(date)) AS reign_no, user_id, username,
       min(date) AS first_date, max(date) AS last_date, count(*) AS day_cnt
FROM days
LEFT JOIN first_registrations USING (user_id)
GROUP BY map_id, user_id, username, days_led_by_others
