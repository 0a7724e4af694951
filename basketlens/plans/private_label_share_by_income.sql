-- Private-label line spend over trip spend per income group and month.
WITH g AS (
    SELECT hh_id, CASE WHEN hh_income <= 10 THEN 1 WHEN hh_income <= 20 THEN 2 WHEN hh_income > 20 THEN 3 END AS income_group FROM households
), num AS (
    SELECT g.income_group, month(t.trip_date) AS month, sum(p.price_paid) AS pl
    FROM purchases p
    JOIN trips t ON p.trip_id = t.trip_id
    JOIN g ON t.hh_id = g.hh_id
    JOIN products pr ON p.prod_id = pr.prod_id
    WHERE lower(pr.brand) = 'ctl br'
    GROUP BY g.income_group, month(t.trip_date)
), den AS (
    SELECT g.income_group, month(t.trip_date) AS month, sum(t.total_spent) AS total
    FROM trips t
    JOIN g ON t.hh_id = g.hh_id
    GROUP BY g.income_group, month(t.trip_date)
)
SELECT n.income_group, n.month, CAST(n.pl AS DOUBLE) / NULLIF(CAST(d.total AS DOUBLE), 0) AS share
FROM num n
LEFT JOIN den d ON n.income_group = d.income_group AND n.month = d.month
WHERE n.income_group IS NOT NULL AND n.month IS NOT NULL AND n.pl IS NOT NULL
