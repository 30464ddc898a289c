WITH finishes AS (SELECT * FROM flag_sound_reports WHERE sound AND event_type = 'match_finish'),
verdicts AS (
    SELECT own.id, own.user_id, own.outcome,
           bool_or(mirror.map_id = own.map_id AND mirror.outcome + own.outcome = 1) AS confirmed
    FROM finishes own
    LEFT JOIN finishes mirror
      ON (mirror.ts, mirror.user_id, mirror.opponent_id) = (own.ts, own.opponent_id, own.user_id)
    GROUP BY ALL
)
SELECT user_id, count(*) AS finish_cnt, count(*) FILTER (confirmed) AS confirmed_cnt,
       count(*) FILTER (NOT confirmed) AS disputed_cnt,
       count(*) FILTER (confirmed IS NULL) AS one_sided_cnt,
       count(*) FILTER (NOT confirmed AND outcome = 1) AS disputed_win_cnt,
       disputed_cnt / nullif(confirmed_cnt + disputed_cnt, 0) AS dispute_ratio
FROM verdicts
GROUP BY user_id
