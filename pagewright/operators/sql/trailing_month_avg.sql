-- Trailing 1, 3, 6 and 12 calendar-month mean closes of every extracted quote row, exact and rounded half to even.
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
), quote_rows AS (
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
),
windowed AS (
    SELECT *,
        sum(close) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s1, count(close) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS c1,
        sum(close) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s3, count(close) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS c3,
        sum(close) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s6, count(close) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS c6,
        sum(close) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s12, count(close) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS c12
    FROM quote_rows
)
SELECT page_id, ticker, page_no, date, open, high, low, close, volume, turnover,
       CASE WHEN c1 > 0 THEN CAST((CAST(s1 * 10000 AS HUGEINT) // (10 * CAST(c1 AS HUGEINT))) + CASE WHEN 2 * (CAST(s1 * 10000 AS HUGEINT) % (10 * CAST(c1 AS HUGEINT))) > (10 * CAST(c1 AS HUGEINT)) OR (2 * (CAST(s1 * 10000 AS HUGEINT) % (10 * CAST(c1 AS HUGEINT))) = (10 * CAST(c1 AS HUGEINT)) AND (CAST(s1 * 10000 AS HUGEINT) // (10 * CAST(c1 AS HUGEINT))) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 1000 END AS avg_1m,
       CASE WHEN c3 > 0 THEN CAST((CAST(s3 * 10000 AS HUGEINT) // (10 * CAST(c3 AS HUGEINT))) + CASE WHEN 2 * (CAST(s3 * 10000 AS HUGEINT) % (10 * CAST(c3 AS HUGEINT))) > (10 * CAST(c3 AS HUGEINT)) OR (2 * (CAST(s3 * 10000 AS HUGEINT) % (10 * CAST(c3 AS HUGEINT))) = (10 * CAST(c3 AS HUGEINT)) AND (CAST(s3 * 10000 AS HUGEINT) // (10 * CAST(c3 AS HUGEINT))) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 1000 END AS avg_3m,
       CASE WHEN c6 > 0 THEN CAST((CAST(s6 * 10000 AS HUGEINT) // (10 * CAST(c6 AS HUGEINT))) + CASE WHEN 2 * (CAST(s6 * 10000 AS HUGEINT) % (10 * CAST(c6 AS HUGEINT))) > (10 * CAST(c6 AS HUGEINT)) OR (2 * (CAST(s6 * 10000 AS HUGEINT) % (10 * CAST(c6 AS HUGEINT))) = (10 * CAST(c6 AS HUGEINT)) AND (CAST(s6 * 10000 AS HUGEINT) // (10 * CAST(c6 AS HUGEINT))) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 1000 END AS avg_6m,
       CASE WHEN c12 > 0 THEN CAST((CAST(s12 * 10000 AS HUGEINT) // (10 * CAST(c12 AS HUGEINT))) + CASE WHEN 2 * (CAST(s12 * 10000 AS HUGEINT) % (10 * CAST(c12 AS HUGEINT))) > (10 * CAST(c12 AS HUGEINT)) OR (2 * (CAST(s12 * 10000 AS HUGEINT) % (10 * CAST(c12 AS HUGEINT))) = (10 * CAST(c12 AS HUGEINT)) AND (CAST(s12 * 10000 AS HUGEINT) // (10 * CAST(c12 AS HUGEINT))) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 1000 END AS avg_12m
FROM windowed
