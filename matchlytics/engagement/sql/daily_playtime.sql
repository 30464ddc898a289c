WITH pieces AS (
    SELECT *, 86400 * unnest(generate_series(floor(session_start / 86400)::BIGINT,
                                             floor(session_end / 86400)::BIGINT)) AS midnight
    FROM build_sessions
)
SELECT make_timestamp(midnight * 1000000)::DATE AS date, country, pieces.device_os,
       sum(least(session_end, midnight + 86400) - greatest(session_start, midnight))::BIGINT
           AS playtime,
       count(*) AS session_cnt, count(DISTINCT user_id) AS player_cnt
FROM pieces
LEFT JOIN first_registrations USING (user_id)
GROUP BY ALL
