SELECT CASE WHEN ts BETWEEN -62135596800 AND 253402300799
            THEN DATE '1970-01-01' + floor(ts / 86400)::INTEGER END AS date,
       count(*) AS row_cnt, count(DISTINCT id) AS id_cnt,
       sum(strlen(event_data))::BIGINT AS payload_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts, max(batch_no) AS last_batch_no
FROM (SELECT * FROM raw_events UNION ALL BY NAME SELECT * FROM event_batches)
GROUP BY ALL
