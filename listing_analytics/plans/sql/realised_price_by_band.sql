WITH limits AS (
    SELECT quantile_disc(total_area, 0.99) AS area, quantile_disc(rooms, 0.99) AS rooms, quantile_disc(balcony, 0.99) AS balcony,
        quantile_disc(ceiling_height, 0.99) AS ceiling_high, quantile_disc(ceiling_height, 0.01) AS ceiling_low
    FROM flats
),
kept AS (
    SELECT DISTINCT a.id, a.first_day_exposition, a.days_exposition, a.last_price, f.*  EXCLUDE (id), c.city,
        a.last_price / NULLIF(f.total_area, 0) AS price_per_sqm
    FROM advertisement a JOIN flats f USING (id) JOIN city c USING (city_id) JOIN settlement_type s USING (type_id), limits l
    WHERE s.type = 'город' AND year(a.first_day_exposition) BETWEEN 2015 AND 2018 AND f.total_area < l.area
      AND COALESCE(f.rooms < l.rooms, f.rooms IS NULL) AND COALESCE(f.balcony < l.balcony, f.balcony IS NULL)
      AND COALESCE(f.ceiling_height > l.ceiling_low AND f.ceiling_height < l.ceiling_high, f.ceiling_height IS NULL)
),
removals AS (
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
),
bands AS (
    SELECT if(city = 'Санкт-Петербург', city, 'ЛенОбл') AS region, sales.id AS sold, discount_pct,
        CASE WHEN days_exposition BETWEEN 1 AND 30 THEN '1-30 days' WHEN days_exposition BETWEEN 31 AND 90 THEN '31-90 days'
             WHEN days_exposition BETWEEN 91 AND 180 THEN '91-180 days' ELSE '181+ days' END AS activity_category
    FROM kept LEFT JOIN sales ON kept.id = sales.id
    WHERE days_exposition IS NOT NULL
)
SELECT region, activity_category, COUNT(*) AS removed_count, COUNT(sold) AS sold_count,
    CAST(ROUND(CAST(COUNT(sold) * 100 AS DECIMAL(38, 9)) / COUNT(*), 2) AS DOUBLE) AS sold_pct, median(discount_pct) AS median_discount_pct
FROM bands GROUP BY region, activity_category
