-- Every well-formed row with its payload fields, repeats included.
SELECT ts, event_type, user_id, doc ->> '$.device_os' AS device_os, doc ->> '$.state' AS state,
       doc ->> '$.opponent_id' AS opponent_id, doc ->> '$.map_id' AS map_id,
       CASE WHEN json_type(doc, '$.outcome') <> 'VARCHAR'
            THEN try_cast(doc -> '$.outcome' AS DOUBLE) END AS outcome
FROM (SELECT *, CASE WHEN json_valid(event_data) THEN event_data END::JSON AS doc
      FROM filter_envelope)
