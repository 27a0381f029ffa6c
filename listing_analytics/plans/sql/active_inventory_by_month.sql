WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
l AS (SELECT first_day_exposition AS pub,
        CAST(first_day_exposition AS TIMESTAMP) + to_microseconds(CAST(ROUND(days_exposition * 86400000000) AS BIGINT)) AS rem
      FROM listings),
months AS (SELECT CAST(m AS DATE) AS month_start FROM range(DATE '2015-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(m))
SELECT m.month_start,
    (SELECT COUNT(*) FROM l WHERE l.pub < m.month_start + INTERVAL 1 MONTH
        AND (l.rem IS NULL OR (l.rem >= m.month_start + INTERVAL 1 MONTH AND l.rem >= l.pub))) AS active_at_end,
    (SELECT COUNT(*) FROM l WHERE l.pub >= m.month_start AND l.pub < m.month_start + INTERVAL 1 MONTH) AS published,
    (SELECT COUNT(*) FROM l WHERE l.rem >= m.month_start AND l.rem < m.month_start + INTERVAL 1 MONTH) AS removed
FROM months m
