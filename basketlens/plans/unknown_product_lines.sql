-- Lines per product missing from products.
SELECT prod_id, count(*) AS n_lines, sum(quantity) AS quantity
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM products pr WHERE pr.prod_id = p.prod_id)
GROUP BY prod_id
