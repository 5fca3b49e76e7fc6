-- The counting reply for each page, and whether its scan reads it.
-- uses: page_replies
WITH pages AS (
    SELECT *
    FROM page_replies
    WHERE is_good
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY source_table, site_id, listing, run_date, page_no)
)
SELECT *, page_no = count(*) FILTER (page_no >= 0 AND NOT is_last) OVER earlier AS is_read
FROM pages
WINDOW earlier AS (PARTITION BY source_table, site_id, listing, run_date ORDER BY page_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
