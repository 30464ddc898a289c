WITH pings AS (
    SELECT user_id, ts, unnest([60, 120, 300, 900, 1800])::BIGINT AS gap_seconds FROM dated_pings
),
openings AS (
    SELECT DISTINCT * FROM pings
    QUALIFY count(*) OVER (PARTITION BY user_id, gap_seconds ORDER BY ts
                           RANGE BETWEEN gap_seconds PRECEDING AND 1 PRECEDING) = 0
),
sessions AS (
    SELECT gap_seconds, max(pings.ts) - openings.ts AS duration
    FROM pings ASOF JOIN openings USING (user_id, gap_seconds, ts)
    GROUP BY user_id, gap_seconds, openings.ts
)
SELECT gap_seconds, count(*) AS session_cnt, count(*) FILTER (duration = 0) AS zero_length_cnt,
       sum(duration)::BIGINT AS total_playtime, quantile_disc(duration, 0.5) AS median_duration,
       quantile_disc(duration, 0.95) AS p95_duration, max(duration) AS max_duration
FROM sessions
GROUP BY gap_seconds
