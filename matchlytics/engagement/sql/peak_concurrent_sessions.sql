-- Every second of every session is counted.
WITH seconds AS (
    SELECT ts, count(*) AS sessions
    FROM (SELECT unnest(generate_series(session_start, session_end)) AS ts FROM build_sessions)
    GROUP BY ts
)
SELECT floor(ts / 3600)::BIGINT * 3600 AS hour_start, max(sessions) AS peak_sessions,
       first(ts ORDER BY sessions DESC, ts) AS peak_ts
FROM seconds
GROUP BY ALL
