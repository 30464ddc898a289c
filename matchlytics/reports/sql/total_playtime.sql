SELECT user_id, device_os, count(*) AS session_cnt, sum(duration)::BIGINT AS total_playtime
FROM build_sessions
GROUP BY ALL
