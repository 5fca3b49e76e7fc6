-- The memory left on each cluster's usable hosts without the largest, against the memory in use.
-- uses: distinct_hosts distinct_vms
WITH members AS (
    SELECT vcenter, cluster, true AS is_host, host_memory_gb AS memory,
           connection_state = 'connected' AND maintenance_state = 'notInMaintenance' AS is_usable,
           is_usable AND row_number() OVER (PARTITION BY vcenter, cluster, is_usable ORDER BY memory DESC) > 1 AS is_left
    FROM distinct_hosts
    WHERE is_current
    UNION ALL
    SELECT vcenter, cluster, false, coalesce(memory_utilization, memory), false, false
    FROM distinct_vms
    WHERE power_state = 'Powered On' AND run_date = (SELECT max(run_date) FROM distinct_hosts)
)
SELECT vcenter, cluster, count(*) FILTER (is_host) AS hosts, count(*) FILTER (is_usable) AS usable_hosts,
       if(count(*) FILTER (is_usable AND memory IS NULL) = 0, coalesce(sum(memory) FILTER (is_left), 0), NULL)
           AS surviving_memory_gb,
       if(count(*) FILTER (NOT is_host AND memory IS NULL) = 0, coalesce(sum(memory) FILTER (NOT is_host), 0), NULL)
           AS used_memory_gb,
       round(surviving_memory_gb - used_memory_gb, 2) AS headroom_gb,
       headroom_gb >= 0 AS survives
FROM members
WHERE cluster IS NOT NULL
GROUP BY vcenter, cluster
