-- The listed records that have an identifier.
-- uses: scan_records
SELECT run_date, listing AS resource_kind, json_extract_string(record, '$.identifier') AS resource_id
FROM scan_records
WHERE source_table = 'resource_pages' AND resource_id IS NOT NULL
