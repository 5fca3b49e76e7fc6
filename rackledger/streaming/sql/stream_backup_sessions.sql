-- Each client's attempts, cut at pauses of more than an hour.
WITH lines AS (
    SELECT *, started_at > lag(started_at) OVER in_order + INTERVAL 60 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM backup_log)
    WHERE client_name IS NOT NULL AND started_at IS NOT NULL AND job_status IN ('success', 'failed', 'missed')
    WINDOW in_order AS (PARTITION BY client_name ORDER BY started_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_name ORDER BY started_at) AS session_no FROM lines
)
SELECT client_name, min(started_at) AS first_started_at, max(started_at) AS last_started_at, count(*) AS attempts,
       count(*) FILTER (job_status <> 'success') AS bad_attempts, bool_or(job_status = 'success') AS succeeded
FROM numbered
GROUP BY client_name, session_no
