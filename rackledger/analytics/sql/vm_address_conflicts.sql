-- The names and addresses that current machines share.
-- uses: distinct_vms
WITH held AS (
    SELECT resource_id, unnest(['name', 'ip', 'mac']) AS value_kind,
           unnest([machine, lower(trim(guest_ip_address, ' ')), lower(trim(mac_address, ' '))]) AS shared_value
    FROM distinct_vms
    WHERE is_current
)
SELECT value_kind, shared_value, count(*) AS vms,
       min(resource_id) AS first_resource_id, max(resource_id) AS last_resource_id
FROM held
WHERE shared_value NOT IN ('', 'none')
GROUP BY value_kind, shared_value
HAVING vms > 1
