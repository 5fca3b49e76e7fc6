-- Assets and cost per type and quarter of expiry.
-- uses: hardware_assets
WITH quarters AS (
    SELECT cs_type, date_trunc('quarter', assumed_hw_expiration_date)::DATE AS expiry_quarter,
           count(*) AS assets, coalesce(sum(cost), 0) AS cost
    FROM (SELECT DISTINCT * FROM hardware_assets)
    GROUP BY ALL
)
SELECT *, (sum(assets) OVER so_far)::BIGINT AS assets_to_date, sum(cost) OVER so_far AS cost_to_date
FROM quarters
WHERE expiry_quarter IS NOT NULL
WINDOW so_far AS (PARTITION BY cs_type ORDER BY expiry_quarter)
UNION ALL
SELECT *, NULL, NULL FROM quarters WHERE expiry_quarter IS NULL
