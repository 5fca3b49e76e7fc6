-- Jobs that went wrong per pattern of their error.
-- uses: logged_jobs
WITH errors AS (
    SELECT *, regexp_replace(lower(string_split_regex(error_text, '[\r\n]')[1]), '[0-9]+', '#', 'g') AS blanked
    FROM logged_jobs
    WHERE job_status IN ('failed', 'missed')
)
SELECT coalesce(nullif(trim(regexp_replace(blanked, '[ \t]+', ' ', 'g'), ' '), ''), '(none)') AS pattern,
       count(*) AS jobs, count(DISTINCT server_name) AS servers, count(DISTINCT client_name) AS clients,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM errors
GROUP BY ALL
