WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
s AS (SELECT CASE WHEN f.rooms = 0 THEN 'studio' WHEN f.rooms = 1 THEN '1' WHEN f.rooms = 2 THEN '2'
                  WHEN f.rooms >= 3 THEN '3+' ELSE 'unknown' END AS room_class,
             a.days_exposition, a.last_price / NULLIF(f.total_area, 0) AS price_per_sqm, f.total_area
      FROM listings a JOIN flats f ON a.id = f.id)
SELECT room_class, COUNT(*) AS listing_count, COUNT(*) FILTER (WHERE days_exposition IS NULL) AS active_count,
    CAST(ROUND(CAST(AVG(price_per_sqm) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_price_per_sqm, CAST(ROUND(CAST(AVG(total_area) AS DECIMAL(38,9)), 1) AS DOUBLE) AS avg_area,
    CAST(quantile_cont(days_exposition, 0.5) AS DOUBLE) AS median_days
FROM s GROUP BY room_class
