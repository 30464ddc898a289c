SELECT id, count(*) AS copy_cnt,
       count(DISTINCT (ts, event_type, user_id, event_data)) AS variant_cnt,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CASE WHEN variant_cnt = 1 THEN 'exact'
            WHEN count(DISTINCT (event_type, user_id, event_data)) = 1 THEN 'retimed'
            ELSE 'conflict' END AS kind
FROM raw_events
WHERE id IS NOT NULL
GROUP BY id
HAVING copy_cnt > 1
