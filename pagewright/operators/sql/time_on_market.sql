-- Kaplan-Meier share of each district's offers still listed, at every age at which some were delisted.
WITH listed AS (
    SELECT search_url, run_at, lower(strip_accents(rtrim(link))) AS link_key
    FROM (SELECT search_url, run_at, unnest(links) AS link FROM search_visits) WHERE link IS NOT NULL
), offers AS (
    SELECT link_key, min(upload_date) AS started, arg_min(district, id) FILTER (district IS NOT NULL) AS district,
        (SELECT max(run_at) FROM listed l WHERE l.link_key = h.link_key) AS ended
    FROM (SELECT *, lower(strip_accents(rtrim(link))) AS link_key FROM offer_history WHERE link IS NOT NULL) h GROUP BY link_key
), judged AS (
    SELECT district, date_diff('day', started::DATE, ended::DATE) AS age_days, EXISTS (
        SELECT 1 FROM listed a JOIN listed b USING (search_url)
        WHERE a.link_key = offers.link_key AND b.run_at > ended + INTERVAL 30 DAY) AS gone
    FROM offers WHERE started >= (SELECT min(run_at) FROM search_visits) AND ended >= started AND district IS NOT NULL
), ages AS (
    SELECT a.district, a.age_days, count(*) AS at_risk, count(*) FILTER (b.gone AND b.age_days = a.age_days) AS gone
    FROM (SELECT DISTINCT district, age_days FROM judged WHERE gone) a
    JOIN judged b ON a.district = b.district AND b.age_days >= a.age_days GROUP BY ALL
)
SELECT district, age_days::INT AS age_days, at_risk, gone,
    product(1 - gone / at_risk) OVER (PARTITION BY district ORDER BY age_days) AS still_listed
FROM ages
