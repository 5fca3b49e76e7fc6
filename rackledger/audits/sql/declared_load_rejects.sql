-- The values that are too long for their column or no number.
-- uses: vm_inventory host_inventory resource_lookups
WITH inventories AS (
    SELECT 'vm_inventory' AS table_name, * FROM vm_inventory
    UNION BY NAME
    SELECT 'host_inventory' AS table_name, * FROM host_inventory
), cells AS (
    UNPIVOT (SELECT run_date, COLUMNS(* EXCLUDE (run_date))::VARCHAR FROM inventories)
    ON COLUMNS(* EXCLUDE (table_name, run_date, resource_id)) INTO NAME column_name VALUE bad_value
), numeric_columns (resource_kind, table_name, column_name, property) AS (
    VALUES ('VirtualMachine', 'vm_inventory', 'memory', 'config|hardware|memoryKB'),
           ('VirtualMachine', 'vm_inventory', 'total_disk_space', 'config|hardware|diskSpace'),
           ('HostSystem', 'host_inventory', 'datastore_disk_space', 'config|diskSpace'),
           ('HostSystem', 'host_inventory', 'host_memory_gb', 'hardware|memorySize')
)
SELECT table_name, run_date, resource_id, column_name, 'too_long' AS reason, bad_value
FROM cells
WHERE length(bad_value) > CASE WHEN column_name IN ('power_state', 'cores_per_socket') THEN 50
                               WHEN column_name IN ('ppdm_backup', 'vsphere_tags') THEN 500
                               ELSE 255 END
UNION
SELECT table_name, run_date, resource_id, column_name, 'not_a_number', texts[property]
FROM resource_lookups JOIN numeric_columns USING (resource_kind)
WHERE numbers[property] IS NULL AND texts[property] <> 'NaN'
