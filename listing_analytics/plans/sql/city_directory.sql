SELECT city_id, city FROM city ORDER BY city ASC NULLS LAST, city_id LIMIT 1000
