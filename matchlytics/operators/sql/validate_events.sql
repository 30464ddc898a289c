WITH documents AS (
    SELECT *, CASE WHEN json_valid(event_data) THEN event_data END::JSON AS doc
    FROM dedup_events
)
SELECT id, ts, event_type, user_id,
       doc ->> '$.username' AS username,
       doc ->> '$.country' AS country,
       doc ->> '$.device_os' AS device_os
FROM documents
WHERE event_type = 'registration'
  AND replace(username, ' ', '') <> '' AND country IS NOT NULL AND device_os IN ('iOS', 'Android')
UNION ALL BY NAME
SELECT id, ts, event_type, user_id, doc ->> '$.device_os' AS device_os, doc ->> '$.state' AS state
FROM documents
WHERE event_type = 'session_ping'
  AND device_os IN ('iOS', 'Android') AND state IN ('started', 'in_progress', 'ended')
UNION ALL BY NAME
SELECT id, ts, event_type, user_id,
       doc ->> '$.opponent_id' AS opponent_id,
       doc ->> '$.map_id' AS map_id,
       CASE WHEN event_type = 'match_finish' AND json_type(doc, '$.outcome') <> 'VARCHAR'
            THEN try_cast(doc -> '$.outcome' AS DOUBLE) END AS outcome
FROM documents
WHERE event_type IN ('match_start', 'match_finish') AND opponent_id <> user_id
