WITH records AS (
    SELECT 'user_stats_all' AS report_name, to_json(r) AS record, total_playtime AS measure
    FROM user_stats_all r
    UNION ALL SELECT 'user_stats_os', to_json(r), total_playtime FROM user_stats_os r
    UNION ALL SELECT 'map_stats', to_json(r), match_cnt FROM map_stats r
    UNION ALL SELECT 'recent_map_counts', to_json(r), match_cnt FROM recent_map_counts r
)
SELECT report_name, count(record) AS record_cnt,
       coalesce(sum(len(record ->> '$.*') - list_count(record ->> '$.*')), 0)::BIGINT AS null_cnt,
       coalesce(sum(measure), 0)::BIGINT AS measure_sum
FROM unnest(['user_stats_all', 'user_stats_os', 'map_stats', 'recent_map_counts']) n(report_name)
LEFT JOIN records USING (report_name)
GROUP BY report_name
