-- One row per run and virtual machine, with its machine key and whether the run is the latest.
-- uses: vm_inventory
SELECT DISTINCT *, nullif(lower(trim(split_part(vm_name, '.', 1), ' ')), '') AS machine,
       run_date = max(run_date) OVER () AS is_current
FROM vm_inventory
