-- Private-label product rows per department.
SELECT department, count(*) AS n_products
FROM products
WHERE lower(brand) = 'ctl br' AND department IS NOT NULL
GROUP BY department
