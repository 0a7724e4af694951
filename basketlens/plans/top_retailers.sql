-- Retailer rows ranked 1 and 2 within each household-month.
WITH {loyalty_tables}, monthly AS (
    SELECT hh_id, count(DISTINCT month(trip_date)) AS n_months
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY hh_id
    HAVING count(DISTINCT month(trip_date)) = 12
)
SELECT hh_id, month, retailer, spend, month_total, rank FROM ranked WHERE rank <= 2
