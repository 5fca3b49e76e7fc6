-- The rows per lookup key of the two keyed reports.
-- uses: host_inventory san_report
SELECT 'host_inventory' AS table_name, sd_name AS lookup_key, count(*) AS row_count FROM host_inventory GROUP BY ALL
UNION ALL
SELECT 'san_report', system_display_name, count(*) FROM san_report GROUP BY ALL
