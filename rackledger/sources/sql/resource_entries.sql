-- The properties and the metrics of each resource and run, with the last entry of a repeated name.
-- uses: counting_replies
WITH lists AS (
    SELECT run_date, resource_id, if(endpoint = 'stats', 'metric', 'property') AS origin,
           if(endpoint = 'stats', json_extract(body, '$.values[0]."stat-list".stat[*]'),
                                  json_extract(body, '$.property[*]')) AS entries
    FROM counting_replies
), entries AS (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM lists
), named AS (
    SELECT *,
           json_extract_string(entry, if(origin = 'metric', '$.statKey.key', '$.name')) AS name,
           json_extract_string(entry, if(origin = 'metric', '$.data[0]', '$.value')) AS text
    FROM entries
)
SELECT run_date, resource_id, name, origin,
       if(origin = 'property', text, NULL) AS value_text,
       if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
          try_cast(text AS DOUBLE), NULL) AS value_number
FROM named
WHERE name IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY run_date, resource_id, origin, name)
