-- The five largest clients of each server.
-- uses: logged_jobs
SELECT server_name,
       row_number() OVER (PARTITION BY server_name ORDER BY sum(size_bytes) DESC, client_name)::INT AS place,
       client_name, count(*) AS jobs, sum(size_bytes)::BIGINT AS stored_bytes,
       sum(size_bytes) / sum(sum(size_bytes)) OVER (PARTITION BY server_name) AS server_share
FROM logged_jobs
WHERE job_status = 'success' AND client_name IS NOT NULL AND size_bytes > 0
GROUP BY server_name, client_name
QUALIFY place <= 5
