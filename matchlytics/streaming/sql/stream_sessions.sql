SELECT * EXCLUDE (session_id) FROM build_sessions
