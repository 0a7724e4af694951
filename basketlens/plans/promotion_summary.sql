-- Trips, itemized trips and trips with a coupon.
SELECT (SELECT count(DISTINCT trip_id) FROM trips) AS n_trips,
       (SELECT count(DISTINCT trip_id) FROM purchases) AS n_itemized_trips,
       (SELECT count(DISTINCT trip_id) FROM purchases WHERE coupon_value <> 0) AS n_promo_trips
