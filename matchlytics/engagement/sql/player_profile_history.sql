WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, id NULLS FIRST) AS place,
           row_number() OVER (PARTITION BY user_id, username, country, device_os
                              ORDER BY ts, id NULLS FIRST) AS place_among_equals
    FROM build_users
)
SELECT user_id, row_number() OVER versions AS version_no, username, country, device_os,
       min(ts) AS valid_from, lead(min(ts)) OVER versions AS valid_to, count(*) AS registration_cnt
FROM runs
GROUP BY user_id, username, country, device_os, place - place_among_equals
WINDOW versions AS (PARTITION BY user_id ORDER BY min(place))
