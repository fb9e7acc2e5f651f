-- Per staged batch: row counts, upload times, null links, repeated rows, multi-price links, zero prices.
WITH distinct_rows AS (
    SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM offer_batches) GROUP BY batch_id
), multi AS (
    SELECT batch_id, count(*) AS n FROM (
        SELECT batch_id, lower(strip_accents(rtrim(link))) AS lk FROM offer_batches
        GROUP BY 1, 2 HAVING count(DISTINCT price) >= 2
    ) GROUP BY batch_id
)
SELECT b.batch_id,
       count(*) AS rows,
       count(DISTINCT b.upload_date) AS upload_times,
       count(*) FILTER (WHERE b.link IS NULL) AS null_links,
       count(*) - d.n AS repeated_rows,
       coalesce(m.n, 0) AS multi_price_links,
       count(*) FILTER (WHERE b.price = 0) AS zero_price,
       (count(DISTINCT b.upload_date) = 1 AND count(*) FILTER (WHERE b.link IS NULL) = 0) AS ok
FROM offer_batches b JOIN distinct_rows d USING (batch_id) LEFT JOIN multi m USING (batch_id)
GROUP BY b.batch_id, d.n, m.n
