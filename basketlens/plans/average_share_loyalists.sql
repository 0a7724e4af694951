-- Every-month shoppers whose top retailer takes at least 80% of yearly spend.
WITH {loyalty_tables}, monthly AS (
    SELECT hh_id, count(DISTINCT month(trip_date)) AS n_months
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY hh_id
    HAVING count(DISTINCT month(trip_date)) = 12
), per AS (
    SELECT hh_id, retailer, sum(spend) AS spend
    FROM rs
    WHERE hh_id IN (SELECT hh_id FROM monthly)
    GROUP BY hh_id, retailer
), year_rank AS (
    SELECT *, row_number() OVER (PARTITION BY hh_id
                                 ORDER BY spend DESC NULLS LAST, retailer ASC NULLS LAST) AS r
    FROM per
), agg AS (
    SELECT hh_id, sum(spend) AS total, sum(CASE WHEN r <= 1 THEN spend END) AS top
    FROM year_rank GROUP BY hh_id
)
SELECT hh_id, CAST(top AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM agg
WHERE total > 0 AND top >= 0.8 * CAST(total AS DECIMAL(18, 2))
