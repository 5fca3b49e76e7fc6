-- Backups per host of their machine's last known placement.
-- uses: logged_jobs distinct_vms
WITH placed AS (
    SELECT job_status, current_host, resource_id
    FROM logged_jobs JOIN distinct_vms USING (machine)
    WHERE job_status IN ('success', 'failed', 'missed') AND current_host IS NOT NULL AND run_date <= started_at::DATE
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY run_date DESC, resource_id) = 1
)
SELECT current_host, count(*) AS jobs, count(*) FILTER (job_status <> 'success') AS bad_jobs,
       count(DISTINCT resource_id) AS vms, bad_jobs / jobs AS failure_rate
FROM placed
GROUP BY current_host
