-- What became of both requests of each listed resource.
-- uses: listed_resources counting_replies
WITH requests AS (
    SELECT DISTINCT run_date, resource_id, unnest(['properties', 'stats']) AS endpoint FROM listed_resources
), tried AS (
    SELECT run_date, resource_id, endpoint, count(DISTINCT reply_id) AS attempts, max(reply_id) AS last_id
    FROM resource_replies
    GROUP BY ALL
)
SELECT requests.*, coalesce(attempts, 0) AS attempts,
       CASE WHEN good.reply_id IS NOT NULL THEN 'ok' WHEN attempts > 0 THEN 'failed' ELSE 'unanswered' END AS outcome,
       shown.reply_id, shown.http_status, shown.error_text
FROM requests
LEFT JOIN tried USING (run_date, resource_id, endpoint)
LEFT JOIN counting_replies AS good USING (run_date, resource_id, endpoint)
LEFT JOIN (SELECT DISTINCT reply_id, http_status, error_text FROM resource_replies) AS shown
       ON shown.reply_id = coalesce(good.reply_id, last_id)
