-- Distinct products per non-NULL module.
SELECT module, count(DISTINCT prod_id) AS n_products
FROM products
WHERE module IS NOT NULL
GROUP BY module
