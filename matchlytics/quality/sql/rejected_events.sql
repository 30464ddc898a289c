SELECT *, if(event_type IN ('registration', 'session_ping', 'match_start', 'match_finish'),
             'missing_field', 'unknown_type') AS reason
FROM (SELECT * FROM raw_events EXCEPT ALL SELECT * FROM filter_envelope)
UNION ALL
SELECT *, 'duplicate_id' FROM (SELECT * FROM filter_envelope EXCEPT ALL SELECT * FROM dedup_events)
UNION ALL
SELECT *, if(event_type LIKE 'match%' AND try(event_data ->> '$.opponent_id') = user_id,
             'self_match', 'bad_payload')
FROM dedup_events kept
ANTI JOIN validate_events valid ON valid.id IS NOT DISTINCT FROM kept.id
UNION ALL
SELECT *, 'unrecoverable' FROM dedup_events SEMI JOIN unrecoverable_reports USING (id)
