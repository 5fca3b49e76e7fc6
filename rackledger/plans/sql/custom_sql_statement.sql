-- Block storage from 1 TB upward, per application.
-- uses: san_report
SELECT app_id, count(*) AS report_rows, count(DISTINCT server_name) AS servers, max(total_size_tb) AS largest_tb
FROM san_report
WHERE total_size_tb >= 1
GROUP BY app_id
