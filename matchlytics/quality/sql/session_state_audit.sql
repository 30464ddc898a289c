WITH observed AS (
    SELECT session.device_os, list(state ORDER BY ts, id NULLS FIRST) AS states,
           count(DISTINCT ping.device_os) AS systems
    FROM build_sessions session
    JOIN dated_pings ping USING (user_id)
    WHERE ts BETWEEN session_start AND session_end
    GROUP BY session_id, session.device_os
)
SELECT device_os, states[1] AS first_state, states[-1] AS last_state, count(*) AS session_cnt,
       sum(len(states))::BIGINT AS ping_cnt, count(*) FILTER (systems = 2) AS mixed_os_cnt,
       count(*) FILTER (list_contains(states[2:], 'started')) AS restarted_cnt
FROM observed
GROUP BY ALL
