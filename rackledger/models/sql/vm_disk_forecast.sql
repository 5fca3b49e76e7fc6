-- The least squares line through each machine's disk use.
-- uses: resource_entries
WITH points AS (
    SELECT resource_id, run_date, value_number AS y, run_date - max(run_date) OVER (PARTITION BY resource_id) AS x
    FROM resource_entries
    WHERE origin = 'metric' AND name = 'guestfilesystem|usage_total' AND value_number IS NOT NULL
), capacities AS (
    SELECT resource_id, arg_max(value_number, run_date) AS capacity_gb
    FROM resource_entries
    WHERE origin = 'metric' AND name = 'guestfilesystem|capacity_total'
    GROUP BY resource_id
)
SELECT resource_id, count(*) AS points, max(run_date) AS last_run, round(regr_slope(y, x), 9) AS growth_gb_per_day,
       round(avg(y) + regr_slope(y, x) * (30 - avg(x)), 9) AS forecast_gb, capacity_gb,
       forecast_gb > capacity_gb AS fills_up
FROM points LEFT JOIN capacities USING (resource_id)
GROUP BY resource_id, capacity_gb
HAVING count(*) >= 3
