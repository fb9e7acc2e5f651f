-- Typed quote rows of every current quote page, read from the table html with regular expressions.
WITH current AS (
    SELECT page_id, url, html FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM quote_pages WHERE html IS NOT NULL
    ) WHERE rn = 1
), tables AS (
    SELECT page_id, url,
           split_part(substr(html, instr(html, '<table class="qTableFull">')), '</table>', 1) AS tbl
    FROM current WHERE instr(html, '<table class="qTableFull">') > 0
), trs AS (
    SELECT page_id, url, unnest(regexp_extract_all(tbl, '<tr[^>]*>(.*?)</tr>', 1)) AS tr FROM tables
), cells AS (
    SELECT page_id, url,
           list_transform(regexp_extract_all(tr, '<td[^>]*>(.*?)</td>', 1),
               lambda c: replace(replace(replace(replace(replace(replace(
                   regexp_replace(c, '<[^>]*>', '', 'g'),
                   '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')) AS cells
    FROM trs
), kept AS (
    SELECT *,
           CASE WHEN regexp_full_match(cells[1], '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                THEN try_strptime(cells[1], '%d.%m.%Y')::DATE END AS date
    FROM cells WHERE len(cells) = 7
), typed AS (
    SELECT page_id, url, date,
           list_transform(cells[2:7], lambda c: CASE WHEN regexp_full_match(replace(c, ' ', ''), '-?[0-9]+(\.[0-9]+)?')
                                              THEN replace(c, ' ', '') END) AS nums
    FROM kept WHERE date IS NOT NULL
)
SELECT page_id,
       regexp_extract(url, '/notowania-historyczne/([^,]*)', 1) AS ticker,
       CASE WHEN regexp_extract(url, '/notowania-historyczne/[^,]*,(.*)$', 1) = '' THEN 1
            ELSE TRY_CAST(regexp_extract(url, '/notowania-historyczne/[^,]*,(.*)$', 1) AS INTEGER) END AS page_no,
       date,
       CAST(nums[1] AS DECIMAL(18, 4)) AS open,
       CAST(nums[2] AS DECIMAL(18, 4)) AS high,
       CAST(nums[3] AS DECIMAL(18, 4)) AS low,
       CAST(nums[4] AS DECIMAL(18, 4)) AS close,
       CAST(CAST(nums[5] AS DECIMAL(38, 4)) AS BIGINT) AS volume,
       CAST(nums[6] AS DECIMAL(20, 2)) AS turnover
FROM typed
