SELECT relation_name, row_cnt FROM build_model
UNION ALL SELECT 'raw_events', count(*) FROM raw_events
UNION ALL SELECT 'clean_events', count(*) FROM clean_events
