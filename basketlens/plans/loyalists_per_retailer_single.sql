-- Distinct single-retailer loyal households per retailer.
WITH spend AS (
    SELECT hh_id, month(trip_date) AS month, retailer, sum(total_spent) AS spend
    FROM trips
    GROUP BY hh_id, month(trip_date), retailer
), totals AS (
    SELECT hh_id, month, sum(spend) AS month_total
    FROM spend
    WHERE hh_id IS NOT NULL AND month IS NOT NULL
    GROUP BY hh_id, month
), loyal AS (
    SELECT s.hh_id, s.retailer
    FROM spend s
    JOIN totals t ON s.hh_id = t.hh_id AND s.month = t.month
    WHERE s.spend > 0.8 * t.month_total
    GROUP BY s.hh_id, s.retailer
    HAVING count(*) = 12
)
SELECT retailer, count(DISTINCT hh_id) AS n_households
FROM loyal
GROUP BY retailer
