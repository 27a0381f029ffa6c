SELECT COUNT(*) AS flat_count, t.type
FROM flats f LEFT JOIN settlement_type t ON t.type_id = f.type_id
GROUP BY t.type
