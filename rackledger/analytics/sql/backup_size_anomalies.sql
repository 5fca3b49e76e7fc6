-- Jobs far from the median size of their peers.
-- uses: logged_jobs
SELECT job_id, client_name, backup_level, size_bytes, count(*) OVER peers AS peer_jobs,
       median(size_bytes) OVER peers AS median_bytes, size_bytes / median_bytes AS size_ratio
FROM logged_jobs
WHERE job_status = 'success' AND client_name IS NOT NULL AND size_bytes > 0
WINDOW peers AS (PARTITION BY server_name, client_name, policy_name, backup_level)
QUALIFY peer_jobs >= 8 AND (size_bytes > 5 * median_bytes OR 5 * size_bytes < median_bytes)
