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
flags AS (
    SELECT f.id,
        NOT COALESCE(f.total_area < l.total_area_limit, FALSE) AS fails_area,
        f.rooms IS NOT NULL AND NOT COALESCE(f.rooms < l.rooms_limit, FALSE) AS fails_rooms,
        f.balcony IS NOT NULL AND NOT COALESCE(f.balcony < l.balcony_limit, FALSE) AS fails_balcony,
        f.ceiling_height IS NOT NULL AND NOT COALESCE(f.ceiling_height > l.ceiling_height_limit_l AND f.ceiling_height < l.ceiling_height_limit_h, FALSE) AS fails_ceiling
    FROM flats f, limits l
)
SELECT id, fails_area, fails_rooms, fails_balcony, fails_ceiling,
    NOT (fails_area OR fails_rooms OR fails_balcony OR fails_ceiling) AS kept
FROM flags
