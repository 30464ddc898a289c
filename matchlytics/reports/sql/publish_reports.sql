SELECT 1::BIGINT AS edition, * FROM report_receipts
UNION ALL
SELECT 2, *
FROM (WITH raw_events AS (SELECT * FROM delivered_events) SELECT * FROM {{report_receipts}})
