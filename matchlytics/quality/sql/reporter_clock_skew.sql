WITH starts AS (SELECT * FROM validate_events WHERE event_type = 'match_start'),
offsets AS (
    SELECT own.user_id, first(own.ts - other.ts ORDER BY abs(own.ts - other.ts), other.ts) AS skew
    FROM starts own
    JOIN starts other ON other.user_id = own.opponent_id AND other.opponent_id = own.user_id
    WHERE abs(own.ts - other.ts) <= 5
    GROUP BY own.id, own.user_id
)
SELECT user_id, count(*) AS compared_cnt, count(*) FILTER (skew <> 0) AS skewed_cnt,
       median(skew::DOUBLE) AS median_offset
FROM offsets
GROUP BY user_id
