-- The offered views and whether they have any reply.
-- uses: scan_records
WITH offered AS (
    SELECT site_id, record ->> 'viewName' AS view_name
    FROM scan_records
    WHERE source_table = 'view_pages' AND listing = 'catalog'
)
SELECT *, EXISTS (FROM view_pages WHERE site_id = offered.site_id AND view_name = offered.view_name) AS fetched
FROM offered
