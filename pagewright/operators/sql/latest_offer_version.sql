-- Every history row dated at its link group's latest non-null upload time, ties included.
WITH keyed AS (
    SELECT *, lower(strip_accents(rtrim(link))) AS lk FROM offer_history
), latest AS (
    SELECT lk, max(upload_date) AS mx FROM keyed WHERE upload_date IS NOT NULL GROUP BY lk
)
SELECT id, surface, num_rooms, market, building_type, year_built, floor_num, num_building_floors, building_material, heating, rent, windows, finishing_state, ownership, available_from, link, district, borough, street, offer_title, price, upload_date
FROM keyed JOIN latest ON keyed.lk = latest.lk AND keyed.upload_date = latest.mx
