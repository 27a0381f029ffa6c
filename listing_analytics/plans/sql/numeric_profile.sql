SELECT 'total_area' AS metric, CAST(ROUND(CAST(MIN(total_area) AS DECIMAL(38,9)), 2) AS DOUBLE) AS min_value, CAST(ROUND(CAST(MAX(total_area) AS DECIMAL(38,9)), 2) AS DOUBLE) AS max_value,
    CAST(ROUND(CAST(AVG(total_area) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_value, CAST(ROUND(CAST(quantile_cont(total_area, 0.5) AS DECIMAL(38,9)), 2) AS DOUBLE) AS median,
    CAST(ROUND(CAST(quantile_cont(total_area, 0.99) AS DECIMAL(38,9)), 2) AS DOUBLE) AS p99
FROM flats WHERE total_area > 0
UNION ALL
SELECT 'rooms' AS metric, CAST(ROUND(CAST(MIN(rooms) AS DECIMAL(38,9)), 2) AS DOUBLE) AS min_value, CAST(ROUND(CAST(MAX(rooms) AS DECIMAL(38,9)), 2) AS DOUBLE) AS max_value,
    CAST(ROUND(CAST(AVG(rooms) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_value, CAST(ROUND(CAST(quantile_cont(rooms, 0.5) AS DECIMAL(38,9)), 2) AS DOUBLE) AS median,
    CAST(ROUND(CAST(quantile_cont(rooms, 0.99) AS DECIMAL(38,9)), 2) AS DOUBLE) AS p99
FROM flats WHERE rooms >= 0
UNION ALL
SELECT 'balcony' AS metric, CAST(ROUND(CAST(MIN(balcony) AS DECIMAL(38,9)), 2) AS DOUBLE) AS min_value, CAST(ROUND(CAST(MAX(balcony) AS DECIMAL(38,9)), 2) AS DOUBLE) AS max_value,
    CAST(ROUND(CAST(AVG(balcony) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_value, CAST(ROUND(CAST(quantile_cont(balcony, 0.5) AS DECIMAL(38,9)), 2) AS DOUBLE) AS median,
    CAST(ROUND(CAST(quantile_cont(balcony, 0.99) AS DECIMAL(38,9)), 2) AS DOUBLE) AS p99
FROM flats WHERE balcony >= 0
UNION ALL
SELECT 'ceiling_height' AS metric, CAST(ROUND(CAST(MIN(ceiling_height) AS DECIMAL(38,9)), 2) AS DOUBLE) AS min_value, CAST(ROUND(CAST(MAX(ceiling_height) AS DECIMAL(38,9)), 2) AS DOUBLE) AS max_value,
    CAST(ROUND(CAST(AVG(ceiling_height) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_value, CAST(ROUND(CAST(quantile_cont(ceiling_height, 0.5) AS DECIMAL(38,9)), 2) AS DOUBLE) AS median,
    CAST(ROUND(CAST(quantile_cont(ceiling_height, 0.99) AS DECIMAL(38,9)), 2) AS DOUBLE) AS p99
FROM flats WHERE ceiling_height > 0
UNION ALL
SELECT 'floor' AS metric, CAST(ROUND(CAST(MIN(floor) AS DECIMAL(38,9)), 2) AS DOUBLE) AS min_value, CAST(ROUND(CAST(MAX(floor) AS DECIMAL(38,9)), 2) AS DOUBLE) AS max_value,
    CAST(ROUND(CAST(AVG(floor) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_value, CAST(ROUND(CAST(quantile_cont(floor, 0.5) AS DECIMAL(38,9)), 2) AS DOUBLE) AS median,
    CAST(ROUND(CAST(quantile_cont(floor, 0.99) AS DECIMAL(38,9)), 2) AS DOUBLE) AS p99
FROM flats WHERE floor >= 0
