WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
l AS (SELECT * FROM listings WHERE id IN (SELECT id FROM flats)),
c AS (SELECT COUNT(*) AS total_count, COUNT(*) FILTER (WHERE days_exposition IS NULL) AS null_count,
             MAX(first_day_exposition) AS max_date, MIN(first_day_exposition) AS min_date FROM l)
SELECT total_count, null_count,
    CAST(100 - CAST(CASE WHEN (total_count) > 0 THEN CAST((CAST(null_count AS HUGEINT) * 20000 + (total_count)) // (2 * CAST(total_count AS HUGEINT)) AS DOUBLE) / 100 END AS DECIMAL(10,2)) AS DOUBLE) AS desc_percent,
    max_date, min_date
FROM c
