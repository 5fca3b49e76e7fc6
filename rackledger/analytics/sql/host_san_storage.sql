-- The block storage rows of each current host.
-- uses: distinct_hosts san_report
SELECT resource_id, sd_name, cluster, count(system_display_name) AS san_rows,
       count(DISTINCT storage_group_name) AS storage_groups, count(DISTINCT app_id) AS applications,
       max(total_size_tb) AS largest_total_tb, max(used_tb) AS largest_used_tb
FROM distinct_hosts
LEFT JOIN san_report ON lower(rtrim(system_display_name, ' ')) = nullif(lower(rtrim(sd_name, ' ')), '')
WHERE is_current
GROUP BY ALL
