-- Control totals of the backup log per report day.
SELECT reported_at::DATE AS report_date, count(*) AS line_count, count(DISTINCT job_id) AS job_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes, count(error_text) AS error_lines,
       coalesce(sum(length(error_text)), 0)::BIGINT AS error_chars, max(finished_at) AS last_finished_at
FROM backup_log
GROUP BY ALL
