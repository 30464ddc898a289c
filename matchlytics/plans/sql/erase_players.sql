WITH listed AS (SELECT DISTINCT user_id FROM build_users WHERE country = 'DEU'),
payloads AS (
    SELECT *, CASE WHEN json_valid(event_data) THEN event_data END::JSON ->> '$' AS payload,
           CASE WHEN json_valid(payload) THEN payload END::JSON ->> '$.opponent_id' AS opponent_id
    FROM raw_events
),
remaining AS MATERIALIZED (
    SELECT * EXCLUDE (payload, opponent_id) FROM payloads
    WHERE (user_id IN (FROM listed) OR opponent_id IN (FROM listed)) IS NOT TRUE
),
final AS (WITH raw_events AS (SELECT * FROM remaining) SELECT * FROM {{layer_sizes}})
SELECT relation_name, old.row_cnt AS old_row_cnt, final.row_cnt
FROM layer_sizes old
JOIN final USING (relation_name)
