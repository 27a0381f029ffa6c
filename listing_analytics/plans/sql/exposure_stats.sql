WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement)
SELECT MAX(days_exposition) AS max_days_exposition, MIN(days_exposition) AS min_days_exposition,
    CAST(ROUND(CAST(AVG(days_exposition) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_days_exposition,
    CAST(quantile_cont(days_exposition, 0.5) AS DOUBLE) AS median_days_exposition
FROM listings
