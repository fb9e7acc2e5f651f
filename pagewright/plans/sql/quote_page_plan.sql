-- Pages 1..14 planned per requested ticker, matched to current stored quote pages.
WITH current AS (
    SELECT page_id, url FROM (
        SELECT page_id, url, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM quote_pages WHERE html IS NOT NULL
    ) WHERE rn = 1
), planned AS (
    SELECT t.ticker, CAST(r.n AS INTEGER) AS page_no,
           CASE WHEN r.n = 1 THEN 'https://quotes.example.net/notowania-historyczne/' || t.ticker
                ELSE 'https://quotes.example.net/notowania-historyczne/' || t.ticker || ',' || CAST(r.n AS VARCHAR) END AS url
    FROM (SELECT DISTINCT ticker FROM quote_requests) t, range(1, 15) r(n)
)
SELECT planned.ticker, planned.page_no, planned.url, current.page_id
FROM planned JOIN current ON planned.url = current.url
