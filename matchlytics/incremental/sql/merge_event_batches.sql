WITH final AS (WITH raw_events AS (SELECT * FROM delivered_events) SELECT * FROM {{dedup_events}}),
origins AS (
    SELECT (id, ts, event_type, user_id, event_data) AS copy,
           first(batch_no ORDER BY batch_no NULLS FIRST) AS batch_no
    FROM delivered_events
    GROUP BY copy
)
SELECT final.*, batch_no,
       CASE WHEN old.ts IS NULL THEN 'inserted' WHEN old = final THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM final
JOIN origins ON copy = (final.id, final.ts, final.event_type, final.user_id, final.event_data)
LEFT JOIN dedup_events old ON old.id IS NOT DISTINCT FROM final.id
