-- Each backup job's last line.
SELECT *, nullif(lower(trim(split_part(client_name, '.', 1), ' ')), '') AS machine
FROM backup_log
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY reported_at DESC) = 1
