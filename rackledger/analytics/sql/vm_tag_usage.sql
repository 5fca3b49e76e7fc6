-- The current machines per tag.
-- uses: distinct_vms
WITH tagged AS (
    SELECT DISTINCT resource_id, power_state, memory,
           unnest(json_extract_string(if(vsphere_tags IN ('none', '[]'), '["none"]', vsphere_tags), '$[*]')) AS tag
    FROM distinct_vms
    WHERE is_current
)
SELECT tag, count(*) AS vms, count(*) FILTER (power_state = 'Powered On') AS powered_on,
       coalesce(sum(memory), 0) AS memory_gb
FROM tagged
GROUP BY tag
