SELECT DISTINCT id, first_day_exposition, CAST(first_day_exposition - DATE '2019-12-31' AS BIGINT) AS days_after
FROM advertisement WHERE first_day_exposition > DATE '2019-12-31'
