-- The records of all scans.
-- uses: counting_pages
SELECT source_table, site_id, listing, run_date, page_no,
       (generate_subscripts(records, 1) - 1)::INT AS record_no, unnest(records) AS record
FROM counting_pages
WHERE is_read
