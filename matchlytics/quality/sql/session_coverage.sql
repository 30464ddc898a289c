SELECT date, count(*) AS play_cnt,
       count(*) FILTER (start_time BETWEEN session_start AND session_end) AS inside_cnt,
       count(session_id) - inside_cnt AS finish_only_cnt,
       play_cnt - count(session_id) AS outside_cnt, outside_cnt / play_cnt AS outside_ratio
FROM build_user_matches play
LEFT JOIN build_sessions session
  ON session.user_id = play.user_id AND finish_time BETWEEN session_start AND session_end
GROUP BY date
