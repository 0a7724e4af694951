-- Like-for-like price index per department and calendar month.
WITH clean AS (
    SELECT DISTINCT trip_id, hh_id, trip_date, retailer, store_code, store_zip3
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date BETWEEN DATE '2003-12-27' AND DATE '2004-12-26'
), lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM purchases) JOIN clean USING (trip_id)
), sold AS (
    SELECT upper(department) AS department, prod_id, date_trunc('month', trip_date)::DATE AS month,
           sum(price_paid)::DOUBLE AS spend, sum(price_paid)::DOUBLE / sum(quantity) AS price
    FROM lines JOIN products USING (prod_id)
    WHERE quantity > 0 AND price_paid > 0 AND department IS NOT NULL
    GROUP BY ALL
), both_months AS (
    SELECT a.department, a.month AS base, b.month, ln(b.price / a.price) AS change,
           a.spend / sum(a.spend) OVER w AS share_a, b.spend / sum(b.spend) OVER w AS share_b
    FROM sold a JOIN sold b ON a.department = b.department AND a.prod_id = b.prod_id
    WINDOW w AS (PARTITION BY a.department, a.month, b.month)
), changes AS (
    SELECT department, base, month, sum((share_a + share_b) / 2 * change) AS log_change,
           count(*) AS n
    FROM both_months GROUP BY ALL
)
SELECT department, month, 100 * exp(avg(log_change)) AS price_index,
       max(n) FILTER (base = month) AS n_products
FROM changes GROUP BY department, month
