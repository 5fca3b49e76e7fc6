-- All attributes, with a metric hiding a property of its name.
-- uses: resource_entries
SELECT *
FROM resource_entries
QUALIFY origin = min(origin) OVER (PARTITION BY run_date, resource_id, name)
