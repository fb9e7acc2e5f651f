-- After loading the first and then the last batch, staging holds exactly the last batch.
SELECT surface, num_rooms, market, building_type, year_built, floor_num, num_building_floors, building_material, heating, rent, windows, finishing_state, ownership, available_from, link, district, borough, street, offer_title, price, upload_date FROM offer_batches WHERE batch_id = (SELECT max(batch_id) FROM offer_batches)
