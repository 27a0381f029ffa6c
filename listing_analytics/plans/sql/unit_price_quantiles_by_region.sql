WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
v AS (SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS region,
             a.last_price / NULLIF(f.total_area, 0) AS x
      FROM listings a JOIN flats f ON a.id = f.id JOIN city c ON c.city_id = f.city_id),
r AS (SELECT region, x, row_number() OVER (PARTITION BY region ORDER BY x) AS rn, count(*) OVER (PARTITION BY region) AS n
      FROM v WHERE x IS NOT NULL)
SELECT region, ANY_VALUE(n) AS listing_count,
    MAX(x) FILTER (WHERE rn = GREATEST(CEIL(0.01 * n), 1)) AS p01,
    MAX(x) FILTER (WHERE rn = CEIL(0.25 * n)) AS p25,
    MAX(x) FILTER (WHERE rn = CEIL(0.5 * n)) AS p50,
    MAX(x) FILTER (WHERE rn = CEIL(0.75 * n)) AS p75,
    MAX(x) FILTER (WHERE rn = CEIL(0.99 * n)) AS p99
FROM r GROUP BY region
