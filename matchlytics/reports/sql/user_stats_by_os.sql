SELECT rank() OVER (ORDER BY total_playtime DESC) AS playtime_rank, *
FROM user_stats_os
WHERE country IN ('SRB', 'USA') AND device_os = 'iOS'
