-- Mean household grocery spend per month and income group.
WITH g AS (
    SELECT hh_id, CASE WHEN hh_income <= 10 THEN 1 WHEN hh_income <= 20 THEN 2 WHEN hh_income > 20 THEN 3 END AS income_group FROM households
), hm AS (
    SELECT t.hh_id, month(t.trip_date) AS month, g.income_group, sum(p.price_paid) AS spend
    FROM purchases p
    JOIN trips t ON p.trip_id = t.trip_id
    JOIN g ON t.hh_id = g.hh_id
    JOIN products pr ON p.prod_id = pr.prod_id
    WHERE pr.department ILIKE '%GROCERY%'
    GROUP BY t.hh_id, month(t.trip_date), g.income_group
), by_income AS (
    SELECT month, income_group, avg(spend) AS avg_spend FROM hm GROUP BY month, income_group
)
SELECT month, income_group, avg_spend FROM by_income
