-- One wide row per listed virtual machine and run.
-- uses: resource_lookups
WITH machines AS (
    SELECT *, if(json_valid(texts['summary|tagJson']), texts['summary|tagJson'], NULL) AS tags,
           list_transform(json_extract(tags, '$[*]'),
                          lambda tag: '<' || (tag ->> 'category') || '-' || (tag ->> 'name') || '>') AS labels,
           metrics['guestfilesystem|usage_total'] AS used,
           metrics['guestfilesystem|capacity_total'] AS capacity
    FROM resource_lookups
    WHERE resource_kind = 'VirtualMachine'
)
SELECT run_date, resource_id,
       texts['config|name'] AS vm_name,
       texts['summary|runtime|powerState'] AS power_state,
       texts['summary|folder'] AS vcenter_folder,
       texts['summary|customTag:AppID|customTagValue'] AS app_id,
       texts['config|version'] AS vm_hardware_version,
       texts['summary|guest|toolsVersion'] AS vm_tools_version,
       texts['summary|guest|fullName'] AS operating_system,
       texts['summary|guest|ipAddress'] AS guest_ip_address,
       texts['net:4000|mac_address'] AS mac_address,
       numbers['config|hardware|memoryKB'] / 1024 ^ 2 AS memory,
       round_even(metrics['mem|consumed_average'] / 1024 ^ 2 * 100, 0) / 100 AS memory_utilization,
       texts['config|hardware|numCpu'] AS virtual_cpu,
       texts['config|hardware|numCoresPerSocket'] AS cores_per_socket,
       round_even(metrics['cpu|usage_average'] * 10000, 0) / 10000 AS cpu_usage,
       round_even(numbers['config|hardware|diskSpace'] / 1024 * 100, 0) / 100 AS total_disk_space,
       round_even(used / 1024 * 100, 0) / 100 AS disk_utilization_tb,
       round_even((capacity - used) / 1024 * 100, 0) / 100 + 0.0 AS disk_capacity_remaining,
       texts['summary|parentHost'] AS current_host,
       texts['summary|parentCluster'] AS cluster,
       texts['summary|parentVcenter'] AS vcenter,
       texts['summary|datastore'] AS datastore,
       texts['summary|customTag:ImageBackup|customTagValue'] AS ppdm_backup,
       texts['summary|customTag:LastBackup|customTagValue'] AS last_successful_backup,
       if(json_type(tags) = 'ARRAY' AND list_count(labels) = len(labels),
          to_json(labels)::VARCHAR, 'none') AS vsphere_tags
FROM machines
