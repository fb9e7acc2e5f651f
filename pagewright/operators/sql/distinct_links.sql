-- One row per link group ever stored.
SELECT DISTINCT lower(strip_accents(rtrim(link))) AS link_key FROM offer_history
