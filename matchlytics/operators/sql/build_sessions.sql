-- A ping opens a session if none precedes it within the gap, and belongs to the latest opening.
WITH openings AS (
    SELECT DISTINCT user_id, ts AS session_start
    FROM dated_pings
    QUALIFY count(*) OVER (
        PARTITION BY user_id ORDER BY ts RANGE BETWEEN 120 PRECEDING AND 1 PRECEDING) = 0
)
SELECT row_number() OVER (ORDER BY ping.user_id, session_start) AS session_id,
       ping.user_id, min(device_os) AS device_os, session_start, max(ts) AS session_end,
       session_end - session_start AS duration
FROM dated_pings ping
ASOF JOIN openings ON openings.user_id = ping.user_id AND ping.ts >= session_start
GROUP BY ping.user_id, session_start
