clean AS (
    SELECT DISTINCT trip_id, hh_id, trip_date, retailer, store_code, store_zip3, total_spent
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date BETWEEN DATE '2003-12-27' AND DATE '2004-12-26'
), people AS (
    SELECT DISTINCT *, CASE WHEN hh_income <= 10 THEN 1 WHEN hh_income <= 20 THEN 2 WHEN hh_income > 20 THEN 3 END AS income_group
    FROM households
), facts AS (
    SELECT l.*, c.hh_id, c.trip_date, c.retailer, upper(p.department) AS department, p.category, p.module, p.brand, p.amount, p.units,
           coalesce(lower(p.brand) = 'ctl br', false) AS private_label, h.income_group
    FROM (SELECT DISTINCT * FROM purchases) l
    JOIN clean c ON c.trip_id = l.trip_id
    LEFT JOIN products p ON p.prod_id = l.prod_id
    LEFT JOIN people h ON h.hh_id = c.hh_id
)
