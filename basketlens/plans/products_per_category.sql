-- Distinct products per non-NULL category.
SELECT category, count(DISTINCT prod_id) AS n_products
FROM products
WHERE category IS NOT NULL
GROUP BY category
