WITH mentions AS (
    SELECT user_id, ts, true AS sent FROM clean_events
    UNION ALL
    SELECT opponent_id, ts, false FROM clean_events WHERE opponent_id IS NOT NULL
)
SELECT user_id, count(*) FILTER (sent) AS sent_cnt, count(*) FILTER (NOT sent) AS named_cnt,
       min(ts) AS first_ts, max(ts) AS last_ts,
       (user_id IN (SELECT user_id FROM raw_events WHERE event_type = 'registration')) IS TRUE
           AS registration_rejected
FROM mentions ANTI JOIN build_users USING (user_id)
GROUP BY user_id
