WITH limits AS (
    SELECT
        (SELECT x FROM (SELECT total_area AS x, row_number() OVER (ORDER BY total_area) AS rn, count(*) OVER () AS n
                        FROM flats WHERE total_area IS NOT NULL) WHERE rn = CEIL(0.99 * n)) AS total_area_limit,
        (SELECT x FROM (SELECT rooms AS x, row_number() OVER (ORDER BY rooms) AS rn, count(*) OVER () AS n
                        FROM flats WHERE rooms IS NOT NULL) WHERE rn = CEIL(0.99 * n)) AS rooms_limit,
        (SELECT x FROM (SELECT balcony AS x, row_number() OVER (ORDER BY balcony) AS rn, count(*) OVER () AS n
                        FROM flats WHERE balcony IS NOT NULL) WHERE rn = CEIL(0.99 * n)) AS balcony_limit,
        (SELECT x FROM (SELECT ceiling_height AS x, row_number() OVER (ORDER BY ceiling_height) AS rn, count(*) OVER () AS n
                        FROM flats WHERE ceiling_height IS NOT NULL) WHERE rn = CEIL(0.99 * n)) AS ceiling_height_limit_h,
        (SELECT x FROM (SELECT ceiling_height AS x, row_number() OVER (ORDER BY ceiling_height) AS rn, count(*) OVER () AS n
                        FROM flats WHERE ceiling_height IS NOT NULL) WHERE rn = GREATEST(CEIL(0.01 * n), 1)) AS ceiling_height_limit_l
),
clean_flats AS (
    SELECT f.* FROM flats f, limits l
    WHERE f.total_area < l.total_area_limit
      AND (f.rooms IS NULL OR f.rooms < l.rooms_limit)
      AND (f.balcony IS NULL OR f.balcony < l.balcony_limit)
      AND (f.ceiling_height IS NULL OR (f.ceiling_height > l.ceiling_height_limit_l AND f.ceiling_height < l.ceiling_height_limit_h))
),
listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
p AS (SELECT c.city, a.last_price / NULLIF(f.total_area, 0) AS price_per_sqm, f.total_area
      FROM listings a JOIN clean_flats f ON a.id = f.id JOIN city c ON c.city_id = f.city_id WHERE a.first_day_exposition BETWEEN DATE '2015-01-01' AND DATE '2018-12-31')
SELECT city, COUNT(*) AS listing_count, CAST(ROUND(CAST(AVG(price_per_sqm) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_price_per_sqm,
    CAST(ROUND(CAST(quantile_cont(price_per_sqm, 0.5) AS DECIMAL(38,9)), 0) AS DOUBLE) AS median_price_per_sqm, CAST(ROUND(CAST(AVG(total_area) AS DECIMAL(38,9)), 1) AS DOUBLE) AS avg_area
FROM p GROUP BY city
