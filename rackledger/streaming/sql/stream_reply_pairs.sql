-- The two counting replies of each resource and run.
-- uses: counting_replies resource_entries
SELECT run_date, resource_id,
       max(reply_id) FILTER (endpoint = 'properties') AS properties_reply_id,
       max(reply_id) FILTER (endpoint = 'stats') AS stats_reply_id,
       if(count(*) = 2, 'both', max(endpoint) || '_only') AS pairing,
       if(count(*) = 2, (max(epoch_us(fetched_at)) - min(epoch_us(fetched_at))) // 1000000, NULL) AS apart_seconds,
       coalesce(max(names), 0) AS attributes
FROM counting_replies
LEFT JOIN (SELECT run_date, resource_id, count(DISTINCT name) AS names FROM resource_entries GROUP BY ALL)
    USING (run_date, resource_id)
GROUP BY run_date, resource_id
