WITH clean AS (SELECT * FROM flag_sound_reports ANTI JOIN unrecoverable_reports USING (id))
SELECT own.id, mirror.id AS mirror_id, own.event_type, own.user_id, own.opponent_id, own.ts,
       if(own.known_map, own.map_id, mirror.map_id) AS map_id,
       if(own.outcome IN (0, 0.5, 1), own.outcome, 1 - mirror.outcome) AS outcome
FROM clean own
LEFT JOIN clean mirror
  ON (mirror.event_type, mirror.ts, mirror.user_id, mirror.opponent_id)
   = (own.event_type, own.ts, own.opponent_id, own.user_id)
