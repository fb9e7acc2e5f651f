-- Offers neither listed nor uploaded since 30 days before their search's last listing, while the search relists others.
WITH listed AS (
    SELECT DISTINCT search_url, run_at, lower(strip_accents(rtrim(link))) AS link_key
    FROM (SELECT search_url, run_at, unnest(links) AS link FROM search_visits) WHERE link IS NOT NULL
), cutoffs AS (
    SELECT search_url, max(run_at) - INTERVAL 30 DAY AS cutoff FROM listed GROUP BY search_url
), relisted AS (
    SELECT search_url, count(*) AS relisted_offers FROM (
        SELECT search_url, link_key FROM listed JOIN cutoffs USING (search_url) GROUP BY search_url, link_key
        HAVING bool_or(run_at < cutoff) AND bool_or(run_at >= cutoff)
    ) GROUP BY search_url
), uploads AS (
    SELECT lower(strip_accents(rtrim(link))) AS link_key, max(upload_date) AS latest_upload FROM offer_history GROUP BY ALL
), anywhere AS (
    SELECT link_key, max(run_at) AS last_listed FROM listed GROUP BY link_key
)
SELECT search_url, link_key, latest_upload, last_listed, relisted_offers
FROM (SELECT DISTINCT search_url, link_key FROM listed) JOIN cutoffs USING (search_url) JOIN relisted USING (search_url)
JOIN uploads USING (link_key) JOIN anywhere USING (link_key)
WHERE latest_upload < cutoff AND last_listed < cutoff
