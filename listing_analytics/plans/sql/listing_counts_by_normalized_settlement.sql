WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement)
SELECT replace(lower(regexp_replace(regexp_replace(c.city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'ё', 'е') AS normalized_name,
    COUNT(*) AS listing_count, COUNT(*) FILTER (WHERE a.days_exposition IS NULL) AS active_count,
    CAST(ROUND(CAST(AVG(a.last_price / NULLIF(f.total_area, 0)) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_price_per_sqm
FROM listings a JOIN flats f ON a.id = f.id JOIN city c ON c.city_id = f.city_id
GROUP BY 1
