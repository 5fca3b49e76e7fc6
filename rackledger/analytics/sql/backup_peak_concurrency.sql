-- Each server's active jobs, swept through each day.
-- uses: logged_jobs
WITH pieces AS (
    SELECT *, unnest(range(date_trunc('day', started_at), finished_at, INTERVAL 1 DAY)) AS midnight
    FROM logged_jobs
    WHERE finished_at > started_at
), events AS (
    SELECT server_name, midnight::DATE AS load_date, unnest([1, -1]) AS change,
           unnest([greatest(started_at, midnight), least(finished_at, midnight + INTERVAL 1 DAY)]) AS moment
    FROM pieces
), levels AS (
    SELECT server_name, load_date, moment, sum(sum(change)) OVER sweep AS active,
           epoch_us(lead(moment) OVER sweep) - epoch_us(moment) AS micros
    FROM events
    GROUP BY server_name, load_date, moment
    WINDOW sweep AS (PARTITION BY server_name, load_date ORDER BY moment)
)
SELECT server_name, load_date, max(active)::BIGINT AS peak_jobs,
       first(moment ORDER BY active DESC, moment) AS peak_at, (sum(micros) // 1000000)::BIGINT AS busy_seconds
FROM levels
WHERE active > 0
GROUP BY ALL
