-- Each virtual machine's latest known values.
-- uses: distinct_vms
SELECT resource_id, min(run_date) AS first_seen, max(run_date) AS last_seen, count(*) AS runs_seen,
       bool_or(is_current) AS active,
       arg_max(vm_name, run_date) AS vm_name,
       arg_max(power_state, run_date) AS power_state,
       arg_max(app_id, run_date) AS app_id,
       arg_max(current_host, run_date) AS current_host,
       arg_max(memory, run_date) AS memory
FROM distinct_vms
GROUP BY resource_id
