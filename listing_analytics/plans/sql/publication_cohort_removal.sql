WITH listings AS (SELECT DISTINCT id, first_day_exposition, days_exposition, last_price FROM advertisement),
c AS (SELECT date_trunc('month', first_day_exposition)::DATE AS cohort_month, COUNT(*) AS cohort_count,
        COUNT(*) FILTER (WHERE days_exposition BETWEEN 0 AND 30) AS w30,
        COUNT(*) FILTER (WHERE days_exposition BETWEEN 0 AND 90) AS w90,
        COUNT(*) FILTER (WHERE days_exposition BETWEEN 0 AND 180) AS w180,
        COUNT(*) FILTER (WHERE days_exposition IS NULL) AS act
      FROM listings GROUP BY 1)
SELECT cohort_month, cohort_count, CASE WHEN (cohort_count) > 0 THEN CAST((CAST(w30 AS HUGEINT) * 20000 + (cohort_count)) // (2 * CAST(cohort_count AS HUGEINT)) AS DOUBLE) / 100 END AS within_30_pct, CASE WHEN (cohort_count) > 0 THEN CAST((CAST(w90 AS HUGEINT) * 20000 + (cohort_count)) // (2 * CAST(cohort_count AS HUGEINT)) AS DOUBLE) / 100 END AS within_90_pct,
    CASE WHEN (cohort_count) > 0 THEN CAST((CAST(w180 AS HUGEINT) * 20000 + (cohort_count)) // (2 * CAST(cohort_count AS HUGEINT)) AS DOUBLE) / 100 END AS within_180_pct, CASE WHEN (cohort_count) > 0 THEN CAST((CAST(act AS HUGEINT) * 20000 + (cohort_count)) // (2 * CAST(cohort_count AS HUGEINT)) AS DOUBLE) / 100 END AS active_pct
FROM c
