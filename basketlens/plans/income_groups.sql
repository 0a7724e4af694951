-- Income group of every household row.
SELECT hh_id, hh_income, CASE WHEN hh_income <= 10 THEN 1 WHEN hh_income <= 20 THEN 2 WHEN hh_income > 20 THEN 3 END AS income_group
FROM households
