-- Each link group's distinct dated price points with the previous price and the change.
WITH points AS (
    SELECT DISTINCT lower(strip_accents(rtrim(link))) AS link_key, upload_date, price
    FROM offer_history WHERE upload_date IS NOT NULL AND price IS NOT NULL
)
SELECT link_key, upload_date, price,
       lag(price) OVER w AS prev_price,
       CAST(price - lag(price) OVER w AS DECIMAL(11, 2)) AS price_change
FROM points
WINDOW w AS (PARTITION BY link_key ORDER BY upload_date, price)
