-- Outcomes per server and day.
-- uses: logged_jobs
WITH days AS (
    SELECT server_name, started_at::DATE AS job_date, count(*) AS jobs,
           count(*) FILTER (job_status = 'success') AS succeeded,
           count(*) FILTER (job_status = 'failed') AS failed,
           count(*) FILTER (job_status = 'missed') AS missed,
           count(DISTINCT client_name) AS clients,
           coalesce(sum(size_bytes) FILTER (job_status = 'success'), 0)::BIGINT AS stored_bytes
    FROM logged_jobs
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, succeeded / nullif(succeeded + failed + missed, 0) AS success_rate,
       sum(succeeded) OVER week / nullif(sum(succeeded + failed + missed) OVER week, 0) AS success_rate_7d
FROM days
WINDOW week AS (PARTITION BY server_name ORDER BY job_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
