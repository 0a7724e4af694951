-- Trip spend per income group and month.
WITH g AS (
    SELECT hh_id, CASE WHEN hh_income <= 10 THEN 1 WHEN hh_income <= 20 THEN 2 WHEN hh_income > 20 THEN 3 END AS income_group FROM households
)
SELECT g.income_group, month(t.trip_date) AS month, sum(t.total_spent) AS total_spent
FROM trips t
JOIN g ON t.hh_id = g.hh_id
GROUP BY g.income_group, month(t.trip_date)
