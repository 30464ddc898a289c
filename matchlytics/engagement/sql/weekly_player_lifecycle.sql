WITH active AS (SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week FROM dated_pings),
compared AS (
    SELECT coalesce(this.week, prior.week + 7) AS week_start,
           this.week IS NOT NULL AS now, prior.week IS NOT NULL AS earlier,
           this.week = min(this.week) OVER (PARTITION BY this.user_id) AS is_first
    FROM active this
    FULL JOIN active prior ON prior.user_id = this.user_id AND prior.week + 7 = this.week
)
SELECT week_start, count(*) FILTER (now) AS active_cnt, count(*) FILTER (is_first) AS new_cnt,
       count(*) FILTER (now AND earlier) AS retained_cnt,
       active_cnt - new_cnt - retained_cnt AS returned_cnt, count(*) FILTER (NOT now) AS lapsed_cnt
FROM compared
WHERE week_start <= (SELECT max(week) FROM active)
GROUP BY week_start
