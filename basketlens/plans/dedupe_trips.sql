-- One row per trip id.
SELECT DISTINCT trip_id, hh_id, trip_date, retailer, store_code, store_zip3, total_spent FROM trips
