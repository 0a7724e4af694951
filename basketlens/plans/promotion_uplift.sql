-- Units on promoted lines against the product's mean quantity without the promotion.
WITH clean AS (
    SELECT DISTINCT trip_id, hh_id, trip_date, retailer, store_code, store_zip3
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date BETWEEN DATE '2003-12-27' AND DATE '2004-12-26'
), lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM purchases) JOIN clean USING (trip_id)
), flagged AS (
    SELECT prod_id, quantity, 'coupon' AS promotion, coupon_value <> 0 AS promoted FROM lines
    UNION ALL
    SELECT prod_id, quantity, 'deal', deal_flag <> 0 FROM lines
), usual AS (
    SELECT prod_id, promotion, avg(quantity) AS mean_quantity
    FROM flagged WHERE quantity > 0 AND NOT promoted GROUP BY ALL
)
SELECT upper(department) AS department, promotion, count(*) AS n_lines, sum(quantity) AS units,
       sum(mean_quantity) AS expected_units, sum(quantity) / sum(mean_quantity) AS uplift
FROM flagged JOIN usual USING (prod_id, promotion) JOIN products USING (prod_id)
WHERE quantity > 0 AND promoted AND department IS NOT NULL
GROUP BY upper(department), promotion
