-- Cohort members per hh_income value.
WITH {loyalty_tables}, monthly AS (
    SELECT hh_id, count(DISTINCT month(trip_date)) AS n_months
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY hh_id
    HAVING count(DISTINCT month(trip_date)) = 12
), members AS (
    SELECT DISTINCT hh_id FROM single
)
SELECT h.hh_income, count(h.hh_id) AS n_households
FROM members m
LEFT JOIN households h ON m.hh_id = h.hh_id
GROUP BY h.hh_income
