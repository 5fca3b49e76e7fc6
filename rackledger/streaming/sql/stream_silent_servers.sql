-- The report days on which a listed server has no line.
WITH heard AS (
    SELECT DISTINCT server_name, reported_at::DATE AS heard_date FROM backup_log
), expected AS (
    SELECT DISTINCT server_name,
           unnest((SELECT generate_series(min(heard_date), max(heard_date), INTERVAL 1 DAY) FROM heard))::DATE
               AS silent_date
    FROM backup_servers
)
SELECT expected.server_name, silent_date, max(heard_date) AS last_heard_date
FROM expected
LEFT JOIN heard ON heard.server_name = expected.server_name AND heard_date <= silent_date
GROUP BY expected.server_name, silent_date
HAVING last_heard_date IS DISTINCT FROM silent_date
