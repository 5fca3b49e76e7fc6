-- The machines that stayed nearly idle.
-- uses: distinct_vms
SELECT resource_id, arg_max_null(vm_name, run_date) AS vm_name, arg_max_null(app_id, run_date) AS app_id,
       count(*) AS runs, avg(cpu_usage) AS mean_cpu_usage, max(cpu_usage) AS peak_cpu_usage,
       arg_max(memory, run_date) AS memory, max(memory_utilization) AS peak_memory_used,
       greatest(arg_max(memory, run_date) - peak_memory_used, 0) AS spare_memory
FROM distinct_vms
WHERE power_state = 'Powered On' AND cpu_usage + memory + memory_utilization IS NOT NULL
GROUP BY resource_id
HAVING runs >= 3 AND peak_cpu_usage < 5
