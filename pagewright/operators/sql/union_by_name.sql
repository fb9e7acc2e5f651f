-- History and staged rows stacked by column name, missing columns null.
SELECT id, CAST(NULL AS BIGINT) AS batch_id, surface, num_rooms, market, building_type, year_built, floor_num, num_building_floors, building_material, heating, rent, windows, finishing_state, ownership, available_from, link, district, borough, street, offer_title, price, upload_date FROM offer_history
UNION ALL
SELECT CAST(NULL AS BIGINT) AS id, batch_id, surface, num_rooms, market, building_type, year_built, floor_num, num_building_floors, building_material, heating, rent, windows, finishing_state, ownership, available_from, link, district, borough, street, offer_title, price, upload_date FROM offer_batches
