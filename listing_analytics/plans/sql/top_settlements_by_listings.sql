WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
g AS (SELECT c.city, COUNT(*) AS listing_count, COUNT(*) FILTER (WHERE a.days_exposition IS NULL) AS act,
             CAST(ROUND(CAST(AVG(a.last_price / NULLIF(f.total_area, 0)) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_price_per_sqm
      FROM listings a JOIN flats f ON a.id = f.id JOIN city c ON c.city_id = f.city_id GROUP BY c.city)
SELECT CAST(row_number() OVER (ORDER BY listing_count DESC, city ASC NULLS LAST) AS BIGINT) AS rank_num,
    city, listing_count, CASE WHEN (listing_count) > 0 THEN CAST((CAST(act AS HUGEINT) * 20000 + (listing_count)) // (2 * CAST(listing_count AS HUGEINT)) AS DOUBLE) / 100 END AS active_pct, avg_price_per_sqm
FROM g ORDER BY listing_count DESC, city ASC NULLS LAST LIMIT 20
