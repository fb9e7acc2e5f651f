-- The current page of every stored url: latest fetch with html, ties to the larger page_id.
SELECT page_id, url, fetched_at, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM (
        SELECT page_id, url, fetched_at, html FROM quote_pages
        UNION ALL SELECT page_id, url, fetched_at, html FROM listing_pages
        UNION ALL SELECT page_id, url, fetched_at, html FROM offer_pages
    ) WHERE html IS NOT NULL
) WHERE rn = 1
