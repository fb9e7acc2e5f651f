-- The last batch as saved in its dated fallback folder.
SELECT surface, num_rooms, market, building_type, year_built, floor_num, num_building_floors, building_material, heating, rent, windows, finishing_state, ownership, available_from, link, district, borough, street, offer_title, price, upload_date, strftime(upload_date, '%Y%m%d') AS batch_date
FROM offer_batches WHERE batch_id = (SELECT max(batch_id) FROM offer_batches)
