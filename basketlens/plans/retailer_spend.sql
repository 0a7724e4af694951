-- Spend per household, month and retailer beside the household's month total.
WITH spend AS (
    SELECT hh_id, month(trip_date) AS month, retailer, sum(total_spent) AS spend
    FROM trips
    GROUP BY hh_id, month(trip_date), retailer
), totals AS (
    SELECT hh_id, month, sum(spend) AS month_total
    FROM spend
    WHERE hh_id IS NOT NULL AND month IS NOT NULL
    GROUP BY hh_id, month
)
SELECT s.hh_id, s.month, s.retailer, s.spend, t.month_total
FROM spend s
LEFT JOIN totals t ON s.hh_id = t.hh_id AND s.month = t.month
