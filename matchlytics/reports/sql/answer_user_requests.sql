WITH requests AS (
    SELECT request_id,
           regexp_extract_all(coalesce(countries, ''), '[^,\s](?:[^,]*[^,\s])?') AS country_list,
           regexp_extract_all(coalesce(oss, ''), '[^,\s](?:[^,]*[^,\s])?') AS os_list
    FROM report_requests
    WHERE report_name = 'user_stats'
),
profiles AS (
    SELECT * FROM user_stats_os WHERE device_os IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM user_stats_all
)
SELECT request_id,
       rank() OVER (PARTITION BY request_id ORDER BY total_playtime DESC NULLS LAST)
           AS playtime_rank,
       profiles.*
FROM requests
JOIN profiles
  ON if(len(os_list) = 0, device_os IS NULL, list_contains(os_list, device_os))
 AND (len(country_list) = 0 OR list_contains(country_list, country))
