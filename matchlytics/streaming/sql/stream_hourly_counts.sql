WITH used AS (
    SELECT batch_no, ts, event_type, floor(ts / 3600)::BIGINT * 3600 AS hour_start
    FROM event_batches
    WHERE ts IS NOT NULL
      AND event_type IN ('registration', 'session_ping', 'match_start', 'match_finish')
),
judged AS (
    SELECT *, (SELECT max(ts) FROM used earlier WHERE earlier.batch_no < used.batch_no)
              >= hour_start + 3600 + 7200 AS late
    FROM used
)
SELECT hour_start, event_type, count(*) FILTER (late IS NOT TRUE) AS on_time_cnt,
       count(*) FILTER (late) AS late_cnt
FROM judged
GROUP BY ALL
