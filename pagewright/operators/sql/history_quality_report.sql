-- One row of defect counts over the offer history.
WITH keyed AS (
    SELECT *, lower(strip_accents(rtrim(link))) AS lk FROM offer_history
), groups AS (
    SELECT lk, count(DISTINCT link) AS spellings, max(upload_date) AS mx FROM keyed GROUP BY lk
), tied AS (
    SELECT keyed.lk FROM keyed JOIN groups ON keyed.lk = groups.lk AND keyed.upload_date = groups.mx
    WHERE keyed.price IS NOT NULL GROUP BY keyed.lk HAVING count(DISTINCT keyed.price) >= 2
)
SELECT
    (SELECT count(*) FROM offer_history) AS rows,
    (SELECT count(*) FROM offer_history WHERE upload_date IS NULL) AS null_upload_date,
    (SELECT count(*) FROM offer_history WHERE price IS NULL) AS null_price,
    (SELECT count(*) FROM offer_history WHERE price = 0) AS zero_price,
    (SELECT count(*) FROM groups) AS link_groups,
    (SELECT count(*) FROM groups WHERE spellings > 1) AS respelled_groups,
    (SELECT count(*) FROM tied) AS tied_groups,
    (SELECT count(*) FROM groups WHERE mx IS NULL) AS undated_groups
