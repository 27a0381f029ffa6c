SELECT id, city_id, type_id FROM flats WHERE id NOT IN (SELECT id FROM advertisement)
