WITH limits AS (
    SELECT quantile_disc(total_area, 0.99) AS area, quantile_disc(rooms, 0.99) AS rooms, quantile_disc(balcony, 0.99) AS balcony,
        quantile_disc(ceiling_height, 0.99) AS ceiling_high, quantile_disc(ceiling_height, 0.01) AS ceiling_low
    FROM flats
),
kept AS (
    SELECT DISTINCT a.id, a.first_day_exposition, a.days_exposition, a.last_price, f.*  EXCLUDE (id), c.city,
        a.last_price / NULLIF(f.total_area, 0) AS price_per_sqm
    FROM advertisement a JOIN flats f USING (id) JOIN city c USING (city_id) JOIN settlement_type s USING (type_id), limits l
    WHERE s.type = 'город' AND year(a.first_day_exposition) BETWEEN 2015 AND 2018 AND f.total_area < l.area
      AND COALESCE(f.rooms < l.rooms, f.rooms IS NULL) AND COALESCE(f.balcony < l.balcony, f.balcony IS NULL)
      AND COALESCE(f.ceiling_height > l.ceiling_low AND f.ceiling_height < l.ceiling_high, f.ceiling_height IS NULL)
),
pairs AS (
    UNPIVOT (
        SELECT if(city = 'Санкт-Петербург', city, 'ЛенОбл') AS region, days_exposition, price_per_sqm, total_area,
            CAST(rooms AS DOUBLE) AS rooms, balcony, ceiling_height, CAST(floor AS DOUBLE) AS floor
        FROM kept WHERE days_exposition IS NOT NULL
    ) ON price_per_sqm, total_area, rooms, balcony, ceiling_height, floor INTO NAME attribute VALUE x
),
ranked AS (
    SELECT region, attribute,
        rank() OVER (PARTITION BY region, attribute ORDER BY x) + (COUNT(*) OVER (PARTITION BY region, attribute, x) - 1) / 2.0 AS rx,
        rank() OVER (PARTITION BY region, attribute ORDER BY days_exposition)
            + (COUNT(*) OVER (PARTITION BY region, attribute, days_exposition) - 1) / 2.0 AS ry
    FROM pairs
)
SELECT region, attribute, COUNT(*) AS listing_count, if(stddev_pop(rx) * stddev_pop(ry) > 0, corr(rx, ry), NULL) AS rank_correlation
FROM ranked GROUP BY region, attribute
