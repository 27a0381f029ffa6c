WITH priced AS (
    SELECT DISTINCT a.id, a.first_day_exposition AS published, a.days_exposition AS days, a.last_price / f.total_area AS price_per_sqm,
        f.city_id, f.rooms, floor(f.total_area / 10) AS area_class
    FROM advertisement a JOIN flats f USING (id)
    WHERE a.last_price > 0 AND f.total_area > 0 AND f.city_id IS NOT NULL AND f.rooms IS NOT NULL
)
SELECT x.id, x.price_per_sqm, COUNT(y.id) AS comparable_count, median(y.price_per_sqm) AS comparable_median,
    (x.price_per_sqm / median(y.price_per_sqm) - 1) * 100 AS premium_pct
FROM priced x LEFT JOIN priced y
    ON x.city_id = y.city_id AND x.rooms = y.rooms AND x.area_class = y.area_class AND y.days IS NOT NULL AND y.published >= DATE '2017-01-01'
WHERE x.days IS NULL
GROUP BY x.id, x.price_per_sqm
