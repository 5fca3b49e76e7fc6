-- Each resource's values in its latest runs with good replies.
-- uses: counting_replies resource_entries
WITH runs AS (
    SELECT resource_id, max(run_date) FILTER (endpoint = 'properties') AS properties_run,
           max(run_date) FILTER (endpoint = 'stats') AS stats_run
    FROM counting_replies
    GROUP BY resource_id
)
SELECT runs.resource_id, properties_run,
       max(value_text) FILTER (entries.name = 'config|name') AS name,
       max(value_text) FILTER (entries.name = 'summary|runtime|powerState') AS power_state,
       max(value_text) FILTER (entries.name = 'summary|parentHost') AS current_host,
       stats_run,
       max(value_number) FILTER (origin = 'metric' AND entries.name = 'cpu|usage_average') AS cpu_usage
FROM runs
LEFT JOIN resource_entries AS entries
       ON entries.resource_id = runs.resource_id AND run_date = if(origin = 'metric', stats_run, properties_run)
GROUP BY ALL
