WITH profiles AS (
    SELECT user_id, username, country, min(registration_date) AS registration_date,
           sum(count(*)) OVER (PARTITION BY user_id) AS registrations, 'all' AS os_scope
    FROM build_users
    GROUP BY user_id, username, country
),
online AS (
    SELECT user_id, count(*) AS sessions, sum(duration)::BIGINT AS total_playtime
    FROM build_sessions
    GROUP BY user_id
)
SELECT user_id, username, country, fav_map, fav_map_win_ratio, total_playtime,
       coalesce(total_win_ratio, 0) AS total_win_ratio,
       coalesce(played, 0) * registrations / sessions AS avg_matches_per_session, registration_date
FROM profiles
LEFT JOIN online USING (user_id)
LEFT JOIN player_records USING (user_id, os_scope)
