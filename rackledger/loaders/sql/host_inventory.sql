-- One wide row per listed host and run.
-- uses: resource_lookups
SELECT run_date, resource_id,
       texts['config|name'] AS name,
       texts['Certificate Summary|ESXi Host Certificate|End Date'] AS cert_end,
       texts['summary|parentVcenter'] AS vcenter,
       texts['summary|parentDatacenter'] AS datacenter,
       texts['summary|parentCluster'] AS cluster,
       string_split(texts['net|mgmt_address'], ',')[-1] AS mgm_ip,
       texts['summary|version'] AS esxi_version,
       texts['hardware|vendorModel'] AS hw_model,
       texts['hardware|serialNumberTag'] AS hw_serial_no,
       texts['runtime|maintenanceState'] AS maintenance_state,
       texts['runtime|connectionState'] AS connection_state,
       round_even(numbers['config|diskSpace'] / 1024 ^ 4 * 100, 0) / 100 AS datastore_disk_space,
       texts['cpu|numCpuSockets'] AS socket,
       texts['hardware|cpuInfo|numCpuCores'] AS cores,
       metrics['summary|number_running_vcpus'] AS vcpu_allocated,
       round_even(metrics['cpu|usage_average'] * 100, 0) / 100 AS host_cpu_usage_pct,
       round_even(numbers['hardware|memorySize'] / 1024 ^ 2 * 100, 0) / 100 AS host_memory_gb,
       metrics['mem|granted_average'] AS memory_allocated_gb,
       round_even(metrics['mem|host_usagePct'] * 100, 0) / 100 AS host_mem_usage_pct,
       round_even(metrics['mem|reservedCapacityPct'] * 100, 0) / 100 AS memory_reserved_pct,
       metrics['mem|overhead_average'] AS memory_overhead,
       texts['cpu|cpuModel'] AS cpu_model,
       round_even(metrics['sys|uptime_latest'] / 86400 * 100, 0) / 100 AS system_uptime_days,
       string_split(name, '.')[1] AS sd_name,
       round_even(metrics['diskspace|total_usage'] / 1024 * 100, 0) / 100 AS disk_utilization
FROM resource_lookups
WHERE resource_kind = 'HostSystem'
