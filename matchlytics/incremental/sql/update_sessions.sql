WITH final AS (WITH raw_events AS (SELECT * FROM delivered_events) SELECT * FROM {{build_sessions}})
SELECT user_id, coalesce(final.device_os, old.device_os) AS device_os, session_start,
       coalesce(final.session_end, old.session_end) AS session_end,
       coalesce(final.duration, old.duration) AS duration,
       CASE WHEN old.duration IS NULL THEN 'inserted' WHEN final.duration IS NULL THEN 'deleted'
            WHEN (old.device_os, old.duration) = (final.device_os, final.duration) THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM final
FULL JOIN build_sessions old USING (user_id, session_start)
