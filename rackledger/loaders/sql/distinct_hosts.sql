-- One row per run and host, with its machine key and whether the run is the latest.
-- uses: host_inventory
SELECT DISTINCT *, nullif(lower(trim(split_part(name, '.', 1), ' ')), '') AS machine,
       run_date = max(run_date) OVER () AS is_current
FROM host_inventory
