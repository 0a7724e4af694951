-- One-row count of every-month shoppers, lapsed households and loyalists.
WITH {loyalty_tables}, monthly AS (
    SELECT hh_id, count(DISTINCT month(trip_date)) AS n_months
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY hh_id
    HAVING count(DISTINCT month(trip_date)) = 12
), days AS (
    SELECT DISTINCT hh_id, day FROM (
        SELECT hh_id, trip_date AS day FROM trips WHERE hh_id IS NOT NULL
        UNION ALL
        SELECT hh_id, DATE '2003-12-27' FROM trips WHERE hh_id IS NOT NULL
        UNION ALL
        SELECT hh_id, DATE '2004-12-26' FROM trips WHERE hh_id IS NOT NULL
    ) WHERE day IS NOT NULL
), numbered AS (
    SELECT hh_id, day, row_number() OVER (PARTITION BY hh_id ORDER BY day) AS n FROM days
), lapsed AS (
    SELECT DISTINCT a.hh_id
    FROM numbered a JOIN numbered b ON a.hh_id = b.hh_id AND b.n = a.n + 1
    WHERE b.day - a.day > 90
)
SELECT (SELECT count(*) FROM monthly) AS n_monthly_shoppers,
       (SELECT count(*) FROM lapsed) AS n_lapsed,
       (SELECT count(DISTINCT hh_id) FROM single) AS n_single,
       (SELECT count(*) FROM two) AS n_two_retailer,
       (SELECT count(*) FROM same_pair) AS n_same_pair,
       (SELECT count(*) FROM cohort) AS n_cohort
