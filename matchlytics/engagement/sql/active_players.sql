SELECT day.date,
       count(DISTINCT user_id) FILTER (visit.date = day.date) AS daily_players,
       count(DISTINCT user_id) FILTER (visit.date > day.date - 7) AS weekly_players,
       count(DISTINCT user_id) AS monthly_players, daily_players / monthly_players AS stickiness
FROM (SELECT DISTINCT date FROM dated_pings) day
JOIN (SELECT DISTINCT date, user_id FROM dated_pings) visit
  ON visit.date BETWEEN day.date - 27 AND day.date
GROUP BY day.date
