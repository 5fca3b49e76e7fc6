-- Each job's last line, and when it was reported.
-- uses: logged_jobs
SELECT job_id, server_name, client_name, backup_level, job_status, started_at, finished_at, size_bytes,
       first_reported_at, reported_at AS last_reported_at, reports
FROM logged_jobs
JOIN (SELECT job_id, min(reported_at) AS first_reported_at, count(DISTINCT reported_at) AS reports
      FROM backup_log GROUP BY job_id) USING (job_id)
