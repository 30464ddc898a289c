SELECT DISTINCT ON (user_id) * FROM build_users ORDER BY user_id, ts, id NULLS FIRST
