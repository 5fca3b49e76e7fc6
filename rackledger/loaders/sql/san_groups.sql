-- Storage groups with their master rows.
-- uses: scan_records
SELECT record ->> 'name' AS storage_group_name, server_name, system_display_name, app_id, application_name,
       round_even((record ->> 'total_size')::DOUBLE / 1024 ^ 4 * 100, 0) / 100 AS total_size_tb,
       round_even((record ->> 'allocated_size')::DOUBLE / 1024 ^ 4 * 100, 0) / 100 AS used_tb
FROM (SELECT record FROM scan_records WHERE source_table = 'san_pages' AND listing = 'groups')
LEFT JOIN san_master ON (record ->> 'name') IS NOT DISTINCT FROM san_master.storage_group_name
