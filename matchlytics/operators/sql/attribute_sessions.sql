SELECT play.* EXCLUDE (date), session_id, device_os
FROM build_user_matches play
JOIN build_sessions USING (user_id)
WHERE finish_time BETWEEN session_start AND session_end
