WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement)
SELECT id, first_day_exposition, CAST(DATE '2019-12-31' - first_day_exposition AS BIGINT) AS age_days,
    CASE WHEN DATE '2019-12-31' - first_day_exposition <= 30 THEN '0-30'
         WHEN DATE '2019-12-31' - first_day_exposition <= 90 THEN '31-90'
         WHEN DATE '2019-12-31' - first_day_exposition <= 180 THEN '91-180'
         WHEN DATE '2019-12-31' - first_day_exposition <= 365 THEN '181-365'
         ELSE '366+' END AS age_band
FROM listings WHERE days_exposition IS NULL AND first_day_exposition <= DATE '2019-12-31'
