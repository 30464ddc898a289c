WITH due AS (
    SELECT user_id, registration_date AS cohort_date, device_os, unnest([1, 7, 14, 28]) AS days
    FROM first_registrations
)
SELECT cohort_date, due.device_os, days::BIGINT AS day_no,
       count(DISTINCT due.user_id) AS cohort_size, count(DISTINCT ping.user_id) AS retained_cnt,
       retained_cnt / cohort_size AS retention
FROM due
LEFT JOIN dated_pings ping ON ping.user_id = due.user_id AND ping.date = cohort_date + days
WHERE cohort_date + days <= DATE '2026-04-12'
GROUP BY cohort_date, due.device_os, days
