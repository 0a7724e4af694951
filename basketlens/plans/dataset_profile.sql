-- One-row profile of the whole panel.
SELECT (SELECT count(*) FROM trips) AS n_trip_rows,
       (SELECT count(trip_id) FROM trips) AS n_trip_ids,
       (SELECT count(DISTINCT hh_id) FROM households) AS n_households,
       (SELECT sum(n) FROM (SELECT retailer, count(DISTINCT store_code) AS n
                            FROM trips WHERE store_code <> 0 GROUP BY retailer)) AS n_stores,
       (SELECT count(DISTINCT prod_id) FROM products) AS n_products,
       (SELECT count(*) FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL)) AS n_categories,
       (SELECT count(*) FROM (SELECT DISTINCT module FROM products WHERE module IS NOT NULL)) AS n_modules,
       (SELECT count(*) FROM (SELECT DISTINCT department FROM products WHERE department IS NOT NULL)) AS n_departments,
       (SELECT count(DISTINCT trip_id) FROM purchases) AS n_itemized_trips,
       (SELECT count(DISTINCT trip_id) FROM purchases WHERE coupon_value <> 0) AS n_promo_trips
