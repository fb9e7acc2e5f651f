-- Staged rows of the latest batch whose price differs from a latest stored version of the offer.
WITH staged AS (
    SELECT * FROM offer_batches WHERE batch_id = (SELECT max(batch_id) FROM offer_batches)
), keyed AS (
    SELECT *, lower(strip_accents(rtrim(link))) AS lk FROM offer_history
), latest_time AS (
    SELECT lk, max(upload_date) AS mx FROM keyed WHERE upload_date IS NOT NULL GROUP BY lk
), latest AS (
    SELECT keyed.lk, keyed.price FROM keyed JOIN latest_time ON keyed.lk = latest_time.lk AND keyed.upload_date = latest_time.mx
)
SELECT batch_id, surface, num_rooms, market, building_type, year_built, floor_num, num_building_floors, building_material, heating, rent, windows, finishing_state, ownership, available_from, link, district, borough, street, offer_title, price, upload_date
FROM staged
WHERE EXISTS (
    SELECT 1 FROM latest
    WHERE latest.lk = lower(strip_accents(rtrim(staged.link)))
      AND latest.price IS NOT NULL AND staged.price IS NOT NULL AND latest.price <> staged.price
)
