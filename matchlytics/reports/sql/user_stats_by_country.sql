SELECT rank() OVER (ORDER BY total_playtime DESC NULLS LAST) AS playtime_rank, *
FROM user_stats_all
WHERE country IN ('SRB', 'USA')
