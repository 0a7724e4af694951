-- Clean trips, one per id: known household, date inside the window.
SELECT DISTINCT trip_id, hh_id, trip_date, retailer, store_code, store_zip3, total_spent
FROM trips
WHERE hh_id IS NOT NULL AND trip_date BETWEEN DATE '2003-12-27' AND DATE '2004-12-26'
