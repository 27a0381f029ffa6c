WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
b AS (SELECT CASE WHEN days_exposition IS NULL THEN 'non category'
             WHEN days_exposition BETWEEN 1 AND 30 THEN '1-30 days'
             WHEN days_exposition BETWEEN 31 AND 90 THEN '31-90 days'
             WHEN days_exposition BETWEEN 91 AND 180 THEN '91-180 days'
             ELSE '181+ days' END AS activity_category, COUNT(*) AS listing_count
      FROM listings GROUP BY 1)
SELECT activity_category, listing_count, CASE WHEN (SUM(listing_count) OVER ()) > 0 THEN CAST((CAST(listing_count AS HUGEINT) * 20000 + (SUM(listing_count) OVER ())) // (2 * CAST(SUM(listing_count) OVER () AS HUGEINT)) AS DOUBLE) / 100 END AS share_pct FROM b
