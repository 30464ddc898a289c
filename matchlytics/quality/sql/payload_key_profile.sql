WITH documents AS (
    SELECT event_type, ts, CASE WHEN json_valid(event_data) THEN event_data END::JSON AS doc
    FROM raw_events
),
entries AS (
    SELECT *, unnest(if(len(json_keys(doc)) > 0, json_keys(doc), [NULL])) AS payload_key
    FROM documents
)
SELECT event_type, payload_key,
       CASE coalesce(json_type(doc, coalesce('/' || payload_key, '$')), 'INVALID')
           WHEN 'INVALID' THEN 'invalid' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
           ELSE 'number' END AS json_type,
       count(*) AS row_cnt, min(ts) AS first_ts, max(ts) AS last_ts
FROM entries
GROUP BY ALL
