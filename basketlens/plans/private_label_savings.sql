-- Cost of the content bought from brands at the private-label price of the same module and unit.
WITH {purchase_lines}, usable AS (
    SELECT *, quantity * amount AS content FROM facts
    WHERE quantity > 0 AND price_paid > 0 AND amount > 0 AND isfinite(amount)
      AND brand IS NOT NULL AND department IS NOT NULL AND module IS NOT NULL AND units IS NOT NULL
), prices AS (
    SELECT module, units, sum(price_paid)::DOUBLE / sum(content) AS price FROM usable WHERE private_label GROUP BY ALL
)
SELECT department, sum(price_paid) AS brand_spend, coalesce(sum(price_paid) FILTER (price IS NOT NULL), 0) AS comparable_spend,
       coalesce(sum(content * price), 0) AS private_label_cost,
       1 - sum(content * price) / sum(price_paid) FILTER (price IS NOT NULL) AS saving
FROM usable LEFT JOIN prices USING (module, units) WHERE NOT private_label GROUP BY department
