-- Distinct products per non-NULL department.
SELECT department, count(DISTINCT prod_id) AS n_products
FROM products
WHERE department IS NOT NULL
GROUP BY department
