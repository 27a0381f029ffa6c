SELECT DISTINCT id, first_day_exposition, days_exposition, last_price,
    CASE WHEN first_day_exposition > DATE '2018-12-31' THEN 'new'
         WHEN date_diff('day', first_day_exposition, DATE '2019-01-01') <= days_exposition THEN 'removed'
         ELSE 'unchanged' END AS change
FROM advertisement
