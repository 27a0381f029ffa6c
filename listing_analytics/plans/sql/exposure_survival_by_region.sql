WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
l AS (SELECT a.*, CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS region
      FROM listings a JOIN flats f ON a.id = f.id JOIN city c ON c.city_id = f.city_id),
t AS (SELECT region, CASE WHEN days_exposition IS NOT NULL THEN days_exposition
                  ELSE CAST(DATE '2019-12-31' - first_day_exposition AS DOUBLE) END AS t,
             days_exposition IS NOT NULL AS removed
      FROM l WHERE first_day_exposition <= DATE '2019-12-31'),
g AS (SELECT region, t, COUNT(*) AS n, COUNT(*) FILTER (WHERE removed) AS removals FROM t WHERE t >= 0 GROUP BY region, t),
r AS (SELECT region, t, removals, SUM(n) OVER (PARTITION BY region ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM g)
SELECT region, t AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(removals AS BIGINT) AS removals,
    exp(SUM(ln(1 - removals / at_risk)) OVER (PARTITION BY region ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS survival
FROM r WHERE removals > 0
