-- The gaps between each client's restore points.
-- uses: logged_jobs
WITH points AS (
    SELECT DISTINCT client_name, finished_at
    FROM logged_jobs
    WHERE job_status = 'success' AND finished_at <= TIMESTAMP '2025-03-10 06:00:00'
), gaps AS (
    SELECT *, epoch_us(lead(finished_at, 1, TIMESTAMP '2025-03-10 06:00:00')
                           OVER (PARTITION BY client_name ORDER BY finished_at)) - epoch_us(finished_at) AS micros
    FROM points
)
SELECT client_name, count(finished_at) AS restore_points, max(micros) // 1000000 AS longest_gap_seconds,
       first(finished_at ORDER BY micros DESC, finished_at) AS longest_gap_from,
       count(*) FILTER (micros > 36 * 3600e6) AS breaches
FROM (SELECT DISTINCT client_name FROM logged_jobs WHERE client_name IS NOT NULL)
LEFT JOIN gaps USING (client_name)
GROUP BY client_name
