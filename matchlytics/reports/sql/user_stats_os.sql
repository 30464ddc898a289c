WITH online AS (
    SELECT user_id, device_os AS os_scope, count(*) AS sessions,
           sum(duration)::BIGINT AS total_playtime
    FROM build_sessions
    GROUP BY ALL
)
SELECT user_id, os_scope AS device_os, username, country, fav_map, fav_map_win_ratio,
       total_playtime, total_win_ratio, coalesce(played, 0) / sessions AS avg_matches_per_session,
       registration_date
FROM first_registrations
LEFT JOIN online USING (user_id)
LEFT JOIN player_records USING (user_id, os_scope)
