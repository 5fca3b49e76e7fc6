-- The longest value of each text column of the keyed reports. A row of nulls keeps an empty report in.
-- uses: host_inventory san_report
WITH cells AS (
    SELECT 'host_inventory' AS table_name, column_name, text
    FROM (FROM host_inventory UNION ALL BY NAME SELECT NULL AS name)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        resource_id, name, cert_end, vcenter, datacenter, cluster, mgm_ip, esxi_version, hw_model, hw_serial_no,
        maintenance_state, connection_state, socket, cores, cpu_model, sd_name))
    UNION ALL
    SELECT 'san_report', column_name, text
    FROM (FROM san_report UNION ALL BY NAME SELECT NULL AS app_id)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        storage_group_name, server_name, system_display_name, app_id, application_name))
)
SELECT table_name, column_name, max(length(rtrim(text, ' ')))::INT AS max_length, greatest(max_length, 255) AS width
FROM cells
GROUP BY table_name, column_name
