WITH sightings AS (
    SELECT (floor(ts / 300)::BIGINT - unnest([0, 1, 2])) * 300 AS period_start, device_os, user_id
    FROM live_events
    WHERE event_type = 'session_ping'
      AND device_os IN ('iOS', 'Android') AND state IN ('started', 'in_progress', 'ended')
)
SELECT period_start, device_os, count(DISTINCT user_id) AS player_cnt FROM sightings GROUP BY ALL
