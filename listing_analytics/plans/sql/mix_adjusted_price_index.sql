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
priced AS (
    SELECT CAST(date_trunc('month', first_day_exposition) AS DATE) AS month_start, price_per_sqm, city_id,
        CASE WHEN rooms = 0 THEN 'studio' WHEN rooms IN (1, 2) THEN CAST(rooms AS VARCHAR) WHEN rooms > 2 THEN '3+' ELSE 'unknown' END AS room_class
    FROM kept WHERE last_price > 0 AND total_area > 0
),
base AS (SELECT city_id, room_class, COUNT(*) AS weight, median(price_per_sqm) AS base_price FROM priced GROUP BY ALL),
monthly AS (SELECT month_start, city_id, room_class, median(price_per_sqm) AS price FROM priced GROUP BY ALL),
levels AS (
    SELECT month_start, 100 * SUM(weight * price) / SUM(weight * base_price) AS price_index
    FROM monthly JOIN base USING (city_id, room_class) GROUP BY month_start
)
SELECT month_start, COUNT(*) AS listing_count, median(price_per_sqm) AS median_price_per_sqm, any_value(price_index) AS price_index
FROM priced JOIN levels USING (month_start) GROUP BY month_start
