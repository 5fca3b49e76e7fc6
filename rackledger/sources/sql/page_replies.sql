-- Every reply to a page request, with its list of records and whether it is good.
WITH replies AS (
    SELECT 'resource_pages' AS source_table, site_id, resource_kind AS listing, run_date, page_no, reply_id,
           http_status, body, '$.resourceList[*]' AS list_path
    FROM resource_pages
    UNION ALL
    SELECT 'view_pages', site_id, view_name, NULL, page_no, reply_id, http_status, body, '$.data[*]'
    FROM view_pages
    UNION ALL
    SELECT 'san_pages', site_id, endpoint, NULL, page_no, reply_id, http_status, body,
           if(endpoint = 'hosts', '$.data[*]', '$.results[*]')
    FROM san_pages
), checked AS (
    SELECT *, if(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS good
    FROM replies
)
SELECT source_table, site_id, listing, run_date, page_no, reply_id,
       good IS NOT NULL AS is_good,
       CASE list_path WHEN '$.resourceList[*]' THEN json_extract(good, '$.resourceList[*]')
                      WHEN '$.results[*]' THEN json_extract(good, '$.results[*]')
                      ELSE json_extract(good, '$.data[*]') END AS records,
       CASE WHEN (source_table, listing) IN (('view_pages', 'catalog'), ('san_pages', 'hosts')) THEN true
            WHEN source_table = 'san_pages' THEN coalesce(json_extract_string(good, '$.paging.next'), '') = ''
            ELSE len(records) = 0 END AS is_last
FROM checked
