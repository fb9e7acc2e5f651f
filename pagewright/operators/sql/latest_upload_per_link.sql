-- Greatest non-null upload time per link group (null when all are null).
SELECT lower(strip_accents(rtrim(link))) AS link_key, max(upload_date) AS upload_date
FROM offer_history GROUP BY 1
