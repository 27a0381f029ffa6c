WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
r AS (SELECT a.last_price / f.total_area AS v FROM listings a JOIN flats f ON a.id = f.id
      WHERE a.last_price > 0 AND f.total_area > 0)
SELECT CAST(ROUND(CAST(MIN(v) AS DECIMAL(38,9)), 2) AS DOUBLE) AS min_sqm_price, CAST(ROUND(CAST(MAX(v) AS DECIMAL(38,9)), 2) AS DOUBLE) AS max_sqm_price,
    CAST(ROUND(CAST(AVG(v) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_sqm_price, CAST(ROUND(CAST(quantile_cont(v, 0.5) AS DECIMAL(38,9)), 2) AS DOUBLE) AS median_sqm_price
FROM r
