SELECT c.city, t.type, COUNT(*) AS flat_count
FROM flats f LEFT JOIN city c ON c.city_id = f.city_id LEFT JOIN settlement_type t ON t.type_id = f.type_id
GROUP BY c.city, t.type
