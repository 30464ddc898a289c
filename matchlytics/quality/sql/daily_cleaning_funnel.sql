WITH stages AS (
    SELECT ts, event_type, 0 AS stage FROM raw_events
    UNION ALL SELECT ts, event_type, 1 FROM filter_envelope
    UNION ALL SELECT ts, event_type, 2 FROM dedup_events
    UNION ALL SELECT ts, event_type, 3 FROM validate_events
    UNION ALL SELECT ts, event_type, 4 FROM clean_events
)
SELECT make_timestamp(ts * 1000000)::DATE AS date,
       if(event_type IN ('registration', 'session_ping', 'match_start', 'match_finish'),
          event_type, 'other') AS event_type,
       count(*) FILTER (stage = 0) AS raw_cnt,
       count(*) FILTER (stage = 1) AS well_formed_cnt,
       count(*) FILTER (stage = 2) AS deduplicated_cnt,
       count(*) FILTER (stage = 3) AS validated_cnt,
       count(*) FILTER (stage = 4) AS clean_cnt
FROM stages
GROUP BY 1, 2
