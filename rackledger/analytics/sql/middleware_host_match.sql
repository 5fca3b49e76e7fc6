-- The virtual machines and the hardware of each middleware's host name.
-- uses: middleware_assets distinct_vms hardware_assets
WITH middleware AS (
    SELECT *, nullif(lower(trim(ss_name, ' ')), '') AS machine FROM middleware_assets
), hardware AS (
    SELECT asset_id, lower(trim(split_part(cs_name, '.', 1), ' ')) AS machine FROM hardware_assets
)
SELECT asset_id, ss_product, ss_name,
       (SELECT count(*) FROM distinct_vms WHERE is_current AND machine = middleware.machine) AS vm_matches,
       (SELECT min(resource_id) FROM distinct_vms WHERE is_current AND machine = middleware.machine)
           AS vm_resource_id,
       (SELECT count(DISTINCT asset_id) FROM hardware WHERE machine = middleware.machine) AS hardware_matches,
       CASE WHEN machine IN (SELECT machine FROM distinct_vms WHERE is_current) THEN 'virtual'
            WHEN machine IN (SELECT machine FROM hardware WHERE asset_id IS NOT NULL) THEN 'physical'
            ELSE 'unknown' END AS runs_on
FROM middleware
