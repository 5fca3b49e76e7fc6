-- Finished backups per server and hour.
SELECT server_name, date_trunc('hour', finished_at) AS hour_start, count(*) AS finished,
       count(*) FILTER (job_status = 'failed') AS failed,
       coalesce(sum(size_bytes) FILTER (job_status = 'success'), 0)::BIGINT AS stored_bytes,
       count(*) FILTER (reported_at > finished_at + INTERVAL 48 HOUR) AS late_lines
FROM (SELECT DISTINCT * FROM backup_log)
WHERE job_status IN ('success', 'failed') AND finished_at IS NOT NULL
GROUP BY ALL
