WITH n AS (
    SELECT city_id, city, replace(lower(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'ё', 'е') AS normalized_name
    FROM city WHERE city IS NOT NULL
)
SELECT city_id, city, normalized_name, variant_count FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY normalized_name) AS variant_count FROM n
) WHERE variant_count > 1
