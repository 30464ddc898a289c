WITH scoped AS (
    SELECT user_id, 'all' AS os_scope, map_id, outcome FROM build_user_matches
    UNION ALL
    SELECT user_id, device_os, map_id, outcome FROM attribute_sessions
),
tallies AS (
    SELECT user_id, os_scope, map_id, count(*) AS match_cnt,
           count(*) FILTER (outcome = 1) AS win_cnt, win_cnt / match_cnt AS win_ratio
    FROM scoped SEMI JOIN build_users USING (user_id)
    GROUP BY user_id, os_scope, map_id
)
SELECT *, rank() OVER (PARTITION BY user_id, os_scope ORDER BY win_ratio DESC, map_id) AS map_rank
FROM tallies
