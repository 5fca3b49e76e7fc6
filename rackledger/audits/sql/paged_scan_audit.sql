-- How far each scan got.
-- uses: page_replies counting_pages
SELECT replies.source_table, replies.site_id, replies.listing, replies.run_date,
       count(*) FILTER (is_read) AS pages_read,
       coalesce(sum(len(pages.records)) FILTER (is_read), 0)::BIGINT AS records,
       count(*) FILTER (is_read AND pages.is_last) > 0 AS complete,
       count(*) FILTER (NOT is_read) AS ignored_pages,
       count(*) FILTER (NOT replies.is_good) AS failed_replies
FROM page_replies AS replies
LEFT JOIN counting_pages AS pages USING (source_table, reply_id)
GROUP BY ALL
