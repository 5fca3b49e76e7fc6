-- Each listed record with maps of its property texts, its property numbers, and its numbers with metrics first.
-- uses: listed_resources resource_entries resource_attributes
WITH properties AS (
    SELECT run_date, resource_id,
           map(list(name), list(value_text)) AS texts, map(list(name), list(value_number)) AS numbers
    FROM resource_entries
    WHERE origin = 'property'
    GROUP BY ALL
), merged AS (
    SELECT run_date, resource_id, map(list(name), list(value_number)) AS metrics
    FROM resource_attributes
    GROUP BY ALL
)
SELECT *
FROM listed_resources
LEFT JOIN properties USING (run_date, resource_id)
LEFT JOIN merged USING (run_date, resource_id)
