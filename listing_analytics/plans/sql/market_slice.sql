WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
slice AS (
    SELECT a.id, a.first_day_exposition, a.days_exposition, a.last_price, f.total_area, f.rooms,
        CASE WHEN f.rooms = 0 THEN 'studio' WHEN f.rooms = 1 THEN '1' WHEN f.rooms = 2 THEN '2' WHEN f.rooms >= 3 THEN '3+' ELSE 'unknown' END AS room_class, c.city, t.type, a.last_price / NULLIF(f.total_area, 0) AS price_per_sqm,
        a.days_exposition IS NULL AS is_active
    FROM listings a JOIN flats f ON a.id = f.id
    LEFT JOIN city c ON c.city_id = f.city_id LEFT JOIN settlement_type t ON t.type_id = f.type_id
)
SELECT * FROM slice
