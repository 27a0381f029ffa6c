WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
b AS (SELECT CAST(FLOOR(days_exposition / 30) * 30 AS DOUBLE) AS bin_start, COUNT(*) AS listing_count FROM listings GROUP BY 1)
SELECT bin_start, listing_count, CASE WHEN (SUM(listing_count) OVER ()) > 0 THEN CAST((CAST(listing_count AS HUGEINT) * 20000 + (SUM(listing_count) OVER ())) // (2 * CAST(SUM(listing_count) OVER () AS HUGEINT)) AS DOUBLE) / 100 END AS share_pct FROM b
