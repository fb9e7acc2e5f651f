-- Monthly exact median price per square metre of each district, over every stored version.
SELECT district, CAST(date_trunc('month', upload_date) AS DATE) AS month,
       median(CAST(price AS DOUBLE) / CAST(surface AS DOUBLE)) AS median_price_per_m2, count(*) AS prices
FROM offer_history
WHERE price > 0 AND surface > 0 AND district IS NOT NULL AND upload_date IS NOT NULL
GROUP BY ALL
