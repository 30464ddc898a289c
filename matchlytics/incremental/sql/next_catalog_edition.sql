WITH documents AS (
    SELECT CASE WHEN json_valid(line_text) THEN line_text END::JSON AS doc
    FROM map_lines
    WHERE NOT regexp_full_match(line_text, '\s*')
)
SELECT doc ->> '$.id' AS map_id, doc ->> '$.name' AS map_name
FROM documents
QUALIFY bool_and(json_type(doc) IS NOT DISTINCT FROM 'OBJECT') OVER ()
