-- Stored offers meeting the saved search; all bounds inclusive.
SELECT id, surface, num_rooms, market, building_type, year_built, floor_num, num_building_floors, building_material, heating, rent, windows, finishing_state, ownership, available_from, link, district, borough, street, offer_title, price, upload_date
FROM offer_history
WHERE price <= 500000 AND surface >= 40 AND surface <> 0 AND price / surface <= 10000
  AND num_rooms IN (2, 3)
  AND district IN ('Wrzosogród', 'Sosnołęka', 'Bursztynowo', 'Kamieniczki Dolne', 'Zielonodwór', 'Jaśminów')
