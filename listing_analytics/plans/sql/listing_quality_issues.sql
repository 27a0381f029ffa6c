WITH per_id AS (
    SELECT id, COUNT(*) AS n, ANY_VALUE(first_day_exposition) AS fde, ANY_VALUE(days_exposition) AS d, ANY_VALUE(last_price) AS p
    FROM advertisement GROUP BY id
)
SELECT id, 'repeated_row' AS issue FROM per_id WHERE n > 1
UNION ALL SELECT id, 'no_flat' FROM per_id WHERE id NOT IN (SELECT id FROM flats)
UNION ALL SELECT id, 'price_missing' FROM per_id WHERE p IS NULL
UNION ALL SELECT id, 'price_not_positive' FROM per_id WHERE p <= 0
UNION ALL SELECT id, 'duration_negative' FROM per_id WHERE d < 0
UNION ALL SELECT id, 'duration_zero' FROM per_id WHERE d = 0
UNION ALL SELECT id, 'duration_fractional' FROM per_id WHERE d <> FLOOR(d)
UNION ALL SELECT id, 'published_after_extract' FROM per_id WHERE fde > DATE '2019-12-31'
