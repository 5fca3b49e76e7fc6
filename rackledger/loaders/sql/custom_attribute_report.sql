-- The usual extra attributes of every listed resource.
-- uses: listed_resources resource_attributes
SELECT run_date, resource_kind, resource_id,
       max(value_text) FILTER (name = 'config|name') AS resource_name,
       max(value_text) FILTER (name = 'config|firmware') AS firmware,
       max(value_text) FILTER (name = 'hardware|biosVersion') AS bios_version,
       max(value_text) FILTER (name = 'config|annotation') AS annotation,
       max(value_number) FILTER (name = 'sys|poweredOn') AS powered_on,
       max(value_number) FILTER (name = 'cpu|usage_average') AS cpu_usage,
       max(value_number) FILTER (name = 'cpu|numCpuSockets') AS sockets,
       max(value_number) FILTER (name = 'config|hardware|memoryKB') AS memory_kb
FROM listed_resources LEFT JOIN resource_attributes USING (run_date, resource_id)
GROUP BY run_date, resource_kind, resource_id
