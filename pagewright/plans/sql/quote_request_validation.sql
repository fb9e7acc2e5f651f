-- Per distinct request: parsed start date and whether the ticker has any stored page with html.
WITH requests AS (
    SELECT DISTINCT ticker, start_date AS start_text FROM quote_requests
), stored AS (
    SELECT DISTINCT regexp_extract(url, '/notowania-historyczne/([^,]*)', 1) AS ticker
    FROM quote_pages WHERE html IS NOT NULL
), parsed AS (
    SELECT ticker, start_text,
           CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(start_text, '%Y-%m-%d')::DATE END AS start_date
    FROM requests
)
SELECT parsed.ticker, parsed.start_text, parsed.start_date, parsed.start_date IS NOT NULL AS valid,
       stored.ticker IS NOT NULL AS has_pages
FROM parsed LEFT JOIN stored ON parsed.ticker = stored.ticker
