-- The smallest id spreads along the links until no label improves.
WITH RECURSIVE links AS (SELECT DISTINCT user_id, opponent_id FROM build_user_matches),
labels (user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT links.opponent_id, min(news.component_id)
    FROM labels news
    JOIN links USING (user_id)
    JOIN recurring.labels held ON held.user_id = links.opponent_id
    WHERE news.component_id < held.component_id
    GROUP BY links.opponent_id
)
SELECT user_id, component_id, count(*) OVER component AS player_cnt,
       (sum(count(*)) OVER component // 2)::BIGINT AS match_cnt
FROM labels
JOIN build_user_matches USING (user_id)
GROUP BY user_id, component_id
WINDOW component AS (PARTITION BY component_id)
