-- Distinct products.
SELECT count(DISTINCT prod_id) AS n_products FROM products
