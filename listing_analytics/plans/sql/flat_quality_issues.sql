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
listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement)
SELECT id, 'city_missing' AS issue FROM flats WHERE city_id IS NULL
UNION ALL SELECT id, 'city_unknown' FROM flats WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city)
UNION ALL SELECT id, 'type_missing' FROM flats WHERE type_id IS NULL
UNION ALL SELECT id, 'type_unknown' FROM flats WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT type_id FROM settlement_type)
UNION ALL SELECT id, 'area_missing' FROM flats WHERE total_area IS NULL
UNION ALL SELECT id, 'area_not_positive' FROM flats WHERE total_area <= 0
UNION ALL SELECT id, 'floor_above_total' FROM flats WHERE floor > floors_total
UNION ALL SELECT id, 'outlier' FROM flats WHERE id NOT IN (SELECT id FROM clean_flats)
