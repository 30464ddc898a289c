SELECT id, ts, event_type, user_id, opponent_id, map_id, outcome
FROM flag_sound_reports report
ANTI JOIN flag_sound_reports mirror
  ON mirror.sound AND mirror.event_type = report.event_type AND mirror.ts = report.ts
 AND mirror.user_id = report.opponent_id AND mirror.opponent_id = report.user_id
WHERE NOT sound AND id IS NOT NULL
