WITH listings AS (
    SELECT DISTINCT a.id, a.first_day_exposition AS published, a.days_exposition AS days FROM advertisement a JOIN flats USING (id)
),
months AS (
    SELECT CAST(date_trunc('month', published) AS DATE) AS publish_month, COUNT(*) AS listing_count,
        COUNT(*) FILTER (published > DATE '2018-12-31') AS new_count,
        COUNT(*) FILTER (published <= DATE '2018-12-31' AND date_diff('day', published, DATE '2019-01-01') <= days) AS changed_count
    FROM listings GROUP BY 1
)
SELECT *, new_count + changed_count > 0 AS rewritten FROM months
