-- Every distinct link spelling with its group key and the number of spellings in the group.
WITH spellings AS (
    SELECT link FROM offer_history UNION SELECT link FROM offer_batches
)
SELECT link, lower(strip_accents(rtrim(link))) AS group_key,
       count(*) OVER (PARTITION BY lower(strip_accents(rtrim(link)))) AS group_size
FROM spellings
