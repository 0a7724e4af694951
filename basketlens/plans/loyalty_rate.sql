-- Share of every-month shoppers in each loyalist group.
WITH {loyalty_tables}, monthly AS (
    SELECT hh_id, count(DISTINCT month(trip_date)) AS n_months
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY hh_id
    HAVING count(DISTINCT month(trip_date)) = 12
), rates AS (
    SELECT 'single' AS cohort,
           (SELECT count(DISTINCT hh_id) FROM single WHERE hh_id IN (SELECT hh_id FROM monthly)) AS n_loyal,
           (SELECT count(*) FROM monthly) AS n_monthly
    UNION ALL
    SELECT 'top2',
           (SELECT count(DISTINCT hh_id) FROM cohort WHERE hh_id IN (SELECT hh_id FROM monthly)),
           (SELECT count(*) FROM monthly)
)
SELECT cohort, n_loyal, n_monthly,
       CAST(n_loyal AS DOUBLE) * 100 / NULLIF(CAST(n_monthly AS DOUBLE), 0) AS pct
FROM rates
