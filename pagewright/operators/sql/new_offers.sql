-- Staged rows of the latest batch whose link group was never stored.
WITH staged AS (
    SELECT * FROM offer_batches WHERE batch_id = (SELECT max(batch_id) FROM offer_batches)
)
SELECT batch_id, surface, num_rooms, market, building_type, year_built, floor_num, num_building_floors, building_material, heating, rent, windows, finishing_state, ownership, available_from, link, district, borough, street, offer_title, price, upload_date
FROM staged
WHERE NOT EXISTS (
    SELECT 1 FROM offer_history h
    WHERE lower(strip_accents(rtrim(h.link))) = lower(strip_accents(rtrim(staged.link)))
)
