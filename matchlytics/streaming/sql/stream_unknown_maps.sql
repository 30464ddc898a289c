SELECT map_id, count(*) AS report_cnt, count(DISTINCT user_id) AS reporter_cnt,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM live_events ANTI JOIN raw_maps USING (map_id)
WHERE event_type IN ('match_start', 'match_finish') AND map_id IS NOT NULL
GROUP BY map_id
