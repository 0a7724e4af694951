-- Monthly private-label share of spend and how far it strays from the year's by chance.
WITH clean AS (
    SELECT DISTINCT trip_id, hh_id, trip_date, retailer, store_code, store_zip3
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date BETWEEN DATE '2003-12-27' AND DATE '2004-12-26'
), lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM purchases) JOIN clean USING (trip_id)
), spend AS (
    SELECT hh_id, month(trip_date) AS month, coalesce(price_paid, 0)::DOUBLE AS paid,
           CASE WHEN lower(brand) = 'ctl br' THEN coalesce(price_paid, 0)::DOUBLE ELSE 0 END AS own
    FROM lines LEFT JOIN products USING (prod_id)
), year AS (
    SELECT sum(own) / nullif(sum(paid), 0) AS year_share, nullif(sum(paid), 0) AS year_paid
    FROM spend
), months AS (
    SELECT month, sum(own) / nullif(sum(paid), 0) AS share, nullif(sum(paid), 0) AS month_paid
    FROM spend GROUP BY month
), parts AS (
    SELECT m.month, share, year_share,
           coalesce(sum(own - share * paid) FILTER (s.month = m.month), 0) / month_paid
           - sum(own - year_share * paid) / year_paid AS d
    FROM months m, year, spend s
    GROUP BY s.hh_id, m.month, share, month_paid, year_share, year_paid
)
SELECT month, share, year_share,
       sqrt(count(*) / nullif(count(*) - 1, 0) * sum(d * d)) AS standard_error
FROM parts GROUP BY month, share, year_share
