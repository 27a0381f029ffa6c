WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
v AS (SELECT a.id, a.last_price / NULLIF(f.total_area, 0) AS price_per_sqm FROM listings a JOIN flats f ON a.id = f.id),
d AS (SELECT * FROM v WHERE price_per_sqm IS NOT NULL),
r AS (SELECT price_per_sqm, row_number() OVER (ORDER BY price_per_sqm) AS rn, COUNT(*) OVER () AS n FROM d),
lim AS (SELECT MAX(price_per_sqm) FILTER (WHERE rn = GREATEST(CEIL(0.01 * n), 1)) AS low,
               MAX(price_per_sqm) FILTER (WHERE rn = CEIL(0.99 * n)) AS high FROM r)
SELECT id, price_per_sqm, CASE WHEN price_per_sqm <= low THEN 'low' ELSE 'high' END AS side
FROM d, lim WHERE price_per_sqm <= low OR price_per_sqm >= high
