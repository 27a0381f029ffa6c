WITH offers AS (
    SELECT DISTINCT a.id, a.first_day_exposition AS started, a.last_price, f.city_id, f.total_area, f.rooms, f.floor, f.floors_total,
        date_diff('day', DATE '1970-01-01', a.first_day_exposition) AS s,
        COALESCE(date_diff('day', DATE '1970-01-01', a.first_day_exposition) + if(a.days_exposition < 0, 0, a.days_exposition), 'infinity'::DOUBLE) AS e
    FROM advertisement a JOIN flats f USING (id)
    WHERE f.city_id IS NOT NULL AND f.total_area IS NOT NULL AND f.rooms IS NOT NULL AND f.floor IS NOT NULL AND f.floors_total IS NOT NULL
),
placed AS (
    SELECT *, MAX(e) OVER (flat ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far FROM offers
    WINDOW flat AS (PARTITION BY city_id, total_area, rooms, floor, floors_total ORDER BY s, id)
),
numbered AS (
    SELECT *, COUNT(*) FILTER (so_far IS NULL OR s > so_far + 30) OVER (
        PARTITION BY city_id, total_area, rooms, floor, floors_total ORDER BY s, id ROWS UNBOUNDED PRECEDING) AS period
    FROM placed
),
periods AS (
    SELECT first(id ORDER BY s, id) AS first_id, last(id ORDER BY s, id) AS last_id, COUNT(*) AS listing_count, MIN(started) AS first_published,
        MAX(e) - MIN(s) AS days, first(last_price ORDER BY s, id) AS p1, last(last_price ORDER BY s, id) AS p2
    FROM numbered GROUP BY city_id, total_area, rooms, floor, floors_total, period
)
SELECT first_id, last_id, listing_count, first_published, if(isinf(days), NULL, days) AS days_on_offer, (p2 / NULLIF(p1, 0) - 1) * 100 AS price_change_pct
FROM periods
