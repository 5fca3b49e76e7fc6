-- Runs of three or more jobs that went wrong.
-- uses: logged_jobs
WITH ordered AS (
    SELECT *, count(*) FILTER (job_status = 'success') OVER in_order AS successes,
           lead(started_at) OVER in_order AS next_start
    FROM logged_jobs
    WHERE client_name IS NOT NULL AND started_at IS NOT NULL AND job_status IN ('success', 'failed', 'missed')
    WINDOW in_order AS (PARTITION BY client_name ORDER BY started_at, job_id)
)
SELECT first(job_id ORDER BY started_at, job_id) AS first_job_id, client_name, count(*) AS jobs,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at,
       last(next_start ORDER BY started_at, job_id) AS recovered_at
FROM ordered
WHERE job_status <> 'success'
GROUP BY client_name, successes
HAVING jobs >= 3
