-- Each virtual machine's versions.
-- uses: distinct_vms
WITH states AS (
    SELECT *, to_json(row(power_state, app_id, current_host, virtual_cpu, memory)) AS state
    FROM distinct_vms
    WHERE vm_name IS NOT NULL
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY resource_id ORDER BY run_date) AS is_new
    FROM states
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY resource_id ORDER BY run_date)::INT AS version_no
    FROM marked
)
SELECT resource_id, version_no, min(run_date) AS valid_from,
       lead(min(run_date)) OVER (PARTITION BY resource_id ORDER BY version_no) AS valid_to,
       count(*) AS runs_seen, power_state, app_id, current_host, virtual_cpu, memory
FROM numbered
GROUP BY resource_id, version_no, power_state, app_id, current_host, virtual_cpu, memory
