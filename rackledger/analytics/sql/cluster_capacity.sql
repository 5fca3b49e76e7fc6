-- What each cluster's hosts have and its running machines were given.
-- uses: distinct_hosts distinct_vms
WITH members AS (
    SELECT run_date, vcenter, cluster, true AS is_host, cores AS cpu_text, host_memory_gb AS memory
    FROM distinct_hosts
    UNION ALL
    SELECT run_date, vcenter, cluster, false, virtual_cpu, memory FROM distinct_vms WHERE power_state = 'Powered On'
), numbered AS (
    SELECT *, if(regexp_full_match(cpu_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
                 try_cast(cpu_text AS DOUBLE), NULL) AS cpus
    FROM members
)
SELECT run_date, vcenter, cluster, count(*) FILTER (is_host) AS hosts, count(*) FILTER (NOT is_host) AS vms,
       coalesce(sum(cpus) FILTER (is_host), 0) AS host_cores,
       coalesce(sum(cpus) FILTER (NOT is_host), 0) AS vm_cpus,
       coalesce(sum(memory) FILTER (is_host), 0) AS host_memory_gb,
       coalesce(sum(memory) FILTER (NOT is_host), 0) AS vm_memory_gb,
       vm_cpus / nullif(host_cores, 0) AS cpu_overcommit,
       vm_memory_gb / nullif(host_memory_gb, 0) AS memory_overcommit
FROM numbered
GROUP BY run_date, vcenter, cluster
