-- Distinct modules per non-NULL department.
SELECT department, count(DISTINCT module) AS n_modules
FROM products
WHERE department IS NOT NULL
GROUP BY department
