-- The counting reply to each request for a resource.
SELECT *
FROM resource_replies
WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
  AND endpoint IN ('properties', 'stats')
QUALIFY row_number() OVER (PARTITION BY run_date, resource_id, endpoint ORDER BY reply_id DESC) = 1
