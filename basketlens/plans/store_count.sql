-- Distinct known stores per retailer, summed.
SELECT sum(n) AS n_stores
FROM (
    SELECT retailer, count(DISTINCT store_code) AS n
    FROM trips
    WHERE store_code <> 0
    GROUP BY retailer
)
