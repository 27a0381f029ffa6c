SELECT * FROM flats ORDER BY id LIMIT 1000
