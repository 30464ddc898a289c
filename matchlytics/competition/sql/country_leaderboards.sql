WITH records AS (
    SELECT user_id, count(*) AS match_cnt, count(*) FILTER (outcome = 1) / count(*) AS win_ratio
    FROM build_user_matches
    GROUP BY user_id
    HAVING match_cnt >= 10
)
SELECT country,
       rank() OVER (PARTITION BY country ORDER BY win_ratio DESC, match_cnt DESC, user_id) AS place,
       user_id, username, match_cnt, win_ratio
FROM records
JOIN first_registrations USING (user_id)
QUALIFY place <= 10
