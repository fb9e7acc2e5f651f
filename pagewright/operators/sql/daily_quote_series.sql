-- Each ticker's trading days once, each row taken whole from the best of all stored fetches.
WITH tables AS (
    SELECT page_id, url, fetched_at,
           split_part(substr(html, instr(html, '<table class="qTableFull">')), '</table>', 1) AS tbl
    FROM quote_pages WHERE html IS NOT NULL AND instr(html, '<table class="qTableFull">') > 0
), trs AS (
    SELECT page_id, url, fetched_at, generate_subscripts(l, 1) AS pos, unnest(l) AS tr
    FROM (SELECT *, regexp_extract_all(tbl, '<tr[^>]*>(.*?)</tr>', 1) AS l FROM tables)
), cells AS (
    SELECT page_id, url, fetched_at, pos,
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
    SELECT page_id, url, fetched_at, pos, date,
           list_transform(cells[2:7], lambda c: CASE WHEN regexp_full_match(replace(c, ' ', ''), '-?[0-9]+(\.[0-9]+)?')
                                              THEN replace(c, ' ', '') END) AS nums
    FROM kept WHERE date IS NOT NULL
), quotes AS (
    SELECT page_id, fetched_at, pos,
       regexp_extract(url, '/notowania-historyczne/([^,]*)', 1) AS ticker,
       date,
       CAST(nums[1] AS DECIMAL(18, 4)) AS open,
       CAST(nums[2] AS DECIMAL(18, 4)) AS high,
       CAST(nums[3] AS DECIMAL(18, 4)) AS low,
       CAST(nums[4] AS DECIMAL(18, 4)) AS close,
       CAST(CAST(nums[5] AS DECIMAL(38, 4)) AS BIGINT) AS volume,
       CAST(nums[6] AS DECIMAL(20, 2)) AS turnover
FROM typed
)
SELECT ticker, date, open, high, low, close, volume, turnover, page_id, fetched_at FROM quotes
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY close IS NOT NULL DESC, fetched_at DESC, page_id DESC, pos) = 1
