SELECT 'city' AS key_kind, city_id AS key_value, COUNT(*) AS flat_count
FROM flats WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city) GROUP BY city_id
UNION ALL
SELECT 'type', type_id, COUNT(*)
FROM flats WHERE type_id IS NULL OR type_id NOT IN (SELECT type_id FROM settlement_type) GROUP BY type_id
