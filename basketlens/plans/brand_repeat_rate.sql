-- Households that buy a brand again within 90 days of their first purchase in a category.
WITH clean AS (
    SELECT DISTINCT trip_id, hh_id, trip_date, retailer, store_code, store_zip3
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date BETWEEN DATE '2003-12-27' AND DATE '2004-12-26'
), lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM purchases) JOIN clean USING (trip_id)
), bought AS (
    SELECT DISTINCT category, upper(brand) AS brand, hh_id, trip_date
    FROM lines JOIN products USING (prod_id)
    WHERE brand IS NOT NULL AND category IS NOT NULL AND (quantity > 0 OR quantity IS NULL)
), firsts AS (
    SELECT *, min(trip_date) OVER (PARTITION BY category, brand, hh_id) AS first_day FROM bought
), buyers AS (
    SELECT category, brand, hh_id,
           bool_or(trip_date > first_day AND trip_date <= first_day + 90) AS repeats
    FROM firsts WHERE first_day + 90 <= DATE '2004-12-26' GROUP BY ALL
)
SELECT category, brand, count(*) AS n_buyers, count(*) FILTER (repeats) AS n_repeaters,
       count(*) FILTER (repeats) / count(*) AS repeat_rate
FROM buyers GROUP BY category, brand
