WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement)
SELECT t.type, CAST(year(a.first_day_exposition) AS BIGINT) AS publication_year, COUNT(*) AS listing_count,
    CASE WHEN (COUNT(*)) > 0 THEN CAST((CAST(COUNT(*) FILTER (WHERE a.days_exposition IS NULL) AS HUGEINT) * 20000 + (COUNT(*))) // (2 * CAST(COUNT(*) AS HUGEINT)) AS DOUBLE) / 100 END AS active_pct
FROM listings a JOIN flats f ON a.id = f.id LEFT JOIN settlement_type t ON t.type_id = f.type_id
GROUP BY ALL
