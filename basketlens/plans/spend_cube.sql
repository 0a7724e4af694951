-- Spend by department, category, month and income group with every subtotal.
WITH {purchase_lines}, l AS (SELECT *, month(trip_date) AS month FROM facts)
SELECT concat_ws(',', CASE WHEN grouping(department) = 0 THEN 'department' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(income_group) = 0 THEN 'income_group' END) AS grouped_by,
       department, category, month, income_group, count(*) AS n_lines, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT hh_id) AS n_households, coalesce(sum(quantity), 0) AS units, coalesce(sum(price_paid), 0) AS spend,
       coalesce(sum(price_paid) FILTER (private_label), 0) AS private_label_spend
FROM l GROUP BY CUBE (department, category, month, income_group) HAVING count(*) > 0
