-- How often each household's main retailer changes between its shopped months.
WITH t AS (
    SELECT DISTINCT trip_id, hh_id, trip_date, retailer, total_spent FROM trips
    WHERE hh_id IS NOT NULL AND trip_date BETWEEN DATE '2003-12-27' AND DATE '2004-12-26' AND retailer IS NOT NULL
), s AS (
    SELECT hh_id, date_trunc('month', trip_date) AS month, retailer, sum(total_spent) AS spend
    FROM t GROUP BY hh_id, date_trunc('month', trip_date), retailer
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hh_id, month
                                 ORDER BY spend DESC NULLS LAST, retailer ASC) AS rk
    FROM s
), main AS (
    SELECT hh_id, month, retailer,
           lag(retailer) OVER (PARTITION BY hh_id ORDER BY month) AS previous
    FROM ranked WHERE rk = 1
)
SELECT hh_id,
       count(*) AS n_months,
       count(*) FILTER (WHERE previous IS NOT NULL AND previous <> retailer) AS n_switches,
       arg_min(retailer, month) AS first_retailer,
       arg_max(retailer, month) AS last_retailer
FROM main
GROUP BY hh_id
