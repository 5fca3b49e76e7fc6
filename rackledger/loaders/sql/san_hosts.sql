-- Storage hosts with their master rows.
-- uses: scan_records
SELECT storage_group_name, record ->> 'name' AS server_name, system_display_name, app_id, application_name,
       round_even((record ->> 'san_capacity_bytes')::DOUBLE / 1024 ^ 4 * 100, 0) / 100 AS total_size_tb,
       round_even((record ->> 'used_san_capacity_bytes')::DOUBLE / 1024 ^ 4 * 100, 0) / 100 AS used_tb
FROM (SELECT record FROM scan_records WHERE source_table = 'san_pages' AND listing = 'hosts')
LEFT JOIN san_master ON (record ->> 'name') IS NOT DISTINCT FROM san_master.server_name
