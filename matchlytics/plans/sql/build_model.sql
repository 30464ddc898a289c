SELECT 'users' AS relation_name, 'table' AS kind, count(*) AS row_cnt FROM build_users
UNION ALL SELECT 'sessions', 'table', count(*) FROM build_sessions
UNION ALL SELECT 'matches', 'table', count(*) FROM build_matches
UNION ALL SELECT 'dated_matches', 'table', count(*) FROM build_matches
UNION ALL SELECT 'user_matches', 'table', count(*) FROM build_user_matches
UNION ALL SELECT 'dated_user_matches', 'table', count(*) FROM build_user_matches
UNION ALL SELECT 'user_match_sessions', 'table', count(*) FROM attribute_sessions
UNION ALL SELECT 'user_stats_all', 'view', count(*) FROM user_stats_all
UNION ALL SELECT 'user_stats_os', 'view', count(*) FROM user_stats_os
UNION ALL SELECT 'map_stats', 'view', count(*) FROM map_stats
