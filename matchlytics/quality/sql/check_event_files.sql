WITH lines AS (
    SELECT file_name, line_no, regexp_full_match(line_text, '\s*') AS blank,
           CASE WHEN json_valid(line_text) THEN line_text END::JSON AS doc,
           NOT blank AND json_type(doc) IS DISTINCT FROM 'OBJECT' AS malformed,
           [NOT regexp_full_match(number, '-?[0-9]+') OR try_cast(number AS BIGINT) IS NULL
            FOR number IN [doc ->> '$.id', doc ->> '$.timestamp'] IF number IS NOT NULL] AS faults
    FROM event_lines
)
SELECT file_name, count(*) AS line_cnt, count(*) FILTER (blank) AS blank_cnt,
       count(*) FILTER (malformed) AS malformed_cnt,
       min(line_no) FILTER (malformed) AS first_malformed_line,
       count(*) FILTER (list_contains(faults, true)) AS bad_number_cnt,
       malformed_cnt = 0 AS loadable
FROM lines
GROUP BY file_name
