-- What changed from each run to the next.
-- uses: distinct_vms
WITH steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS run_before
    FROM (SELECT DISTINCT run_date FROM distinct_vms)
    QUALIFY run_before IS NOT NULL
), compared AS (
    SELECT steps.run_date, resource_id,
           bool_or(vms.run_date = run_before) AS was_there, bool_or(vms.run_date > run_before) AS is_there,
           max(current_host) FILTER (vms.run_date = run_before) AS old_host,
           max(current_host) FILTER (vms.run_date > run_before) AS new_host
    FROM steps JOIN distinct_vms AS vms ON vms.run_date IN (steps.run_date, run_before)
    GROUP BY ALL
)
SELECT run_date, resource_id,
       CASE WHEN NOT was_there THEN 'added' WHEN NOT is_there THEN 'removed' ELSE 'moved' END AS change,
       old_host, new_host
FROM compared
WHERE was_there <> is_there OR old_host <> new_host
