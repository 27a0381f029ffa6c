WITH removals AS (
    SELECT DISTINCT a.id, a.last_price, a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS day,
        f.city_id, f.total_area, f.rooms, f.floor, f.floors_total
    FROM advertisement a JOIN flats f USING (id)
    WHERE a.days_exposition IS NOT NULL
),
entries AS (
    SELECT id, last_price, NULL AS sale_id, NULL AS sale_price, day, city_id, total_area, rooms, floor, floors_total FROM removals
    UNION ALL
    SELECT NULL, NULL, sale_id, sale_price, sale_date, city_id, total_area, rooms, floor, floors_total FROM sale_registry
),
before AS (
    SELECT sale_id, sale_price, day, city_id || total_area || rooms || floor || floors_total IS NOT NULL AS known,
        lag(id) OVER flat AS id, lag(last_price) OVER flat AS last_price, lag(day) OVER flat AS removed
    FROM entries
    WINDOW flat AS (PARTITION BY city_id, total_area, rooms, floor, floors_total ORDER BY day, sale_id IS NOT NULL, COALESCE(id, sale_id))
),
matches AS (
    SELECT sale_id, sale_price, if(known AND day - removed <= 90, id, NULL) AS id, last_price, CAST(day - removed AS BIGINT) AS waited
    FROM before WHERE sale_id IS NOT NULL
),
sales AS (
    SELECT sale_id, id, if(id IS NULL, NULL, waited) AS days_to_sale,
        if(id IS NOT NULL AND sale_price > 0 AND last_price > 0, (1 - sale_price / last_price) * 100, NULL) AS discount_pct
    FROM matches
)
SELECT * FROM sales
