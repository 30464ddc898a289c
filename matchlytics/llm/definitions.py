"""DuckDB reference queries for results that can be expressed in SQL. Not designed to scale."""

WITHOUT_BOILERPLATE_SQL = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages, *
    FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT page, site_pages, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM numbered
    )
),
judged AS (
    SELECT *, bare != '' AND pages >= 3 AND pages / site_pages > 0.02 AS boilerplate
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS pages FROM lines)
),
cleaned AS (
    SELECT page, count_if(boilerplate) AS dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT boilerplate), '') AS text
    FROM judged
    GROUP BY page
)
SELECT doc_id, cleaned.text, lang, source, n_chars, coalesce(dropped, 0)::INTEGER AS lines_dropped
FROM numbered LEFT JOIN cleaned USING (page)
"""

# Rule-based verdicts of ``queries.url_verdicts``; the verdict is null for URLs left to the models.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parsed AS MATERIALIZED (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parsed.host, parsed.path, rules.host || rules.path AS rule, verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""
