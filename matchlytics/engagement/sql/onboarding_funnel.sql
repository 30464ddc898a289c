WITH pinged AS (
    SELECT user_id, country, ts AS registered_at,
           (SELECT min(ts) FROM dated_pings ping
            WHERE ping.user_id = player.user_id AND ping.ts >= player.ts) AS pinged_at
    FROM first_registrations player
),
played AS (
    SELECT pinged.*, min(start_time) AS played_at, bool_or(outcome = 1) AS won
    FROM pinged
    LEFT JOIN build_user_matches play ON play.user_id = pinged.user_id AND start_time >= pinged_at
    GROUP BY ALL
)
SELECT country, count(*) AS registered_cnt, count(pinged_at) AS pinged_cnt,
       count(played_at) AS played_cnt, count(*) FILTER (won) AS won_cnt,
       avg(played_at - registered_at) AS avg_seconds_to_match
FROM played
GROUP BY country
