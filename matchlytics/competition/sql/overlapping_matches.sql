WITH plays AS (
    SELECT row_number() OVER (ORDER BY user_id, opponent_id, map_id, start_time) AS play_no, *
    FROM build_user_matches
    WHERE finish_time > start_time
),
stretches AS (
    SELECT user_id, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) - ts AS seconds
    FROM (SELECT DISTINCT user_id, unnest([start_time, finish_time]) AS ts FROM plays)
),
crowded AS (
    SELECT user_id, seconds, list(play_no) AS running
    FROM stretches
    JOIN plays USING (user_id)
    WHERE start_time <= ts AND ts < finish_time
    GROUP BY user_id, ts, seconds
    HAVING count(*) > 1
)
SELECT user_id, match_cnt, list_unique(flatten(list(running)))::BIGINT AS overlapping_cnt,
       max(len(running)) AS max_parallel, sum(seconds)::BIGINT AS overlap_seconds
FROM crowded
JOIN (SELECT user_id, count(*) AS match_cnt FROM plays GROUP BY user_id) USING (user_id)
GROUP BY user_id, match_cnt
