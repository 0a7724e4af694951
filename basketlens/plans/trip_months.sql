-- Trips with their household, month of year and total.
SELECT hh_id, trip_id, month(trip_date) AS month, total_spent FROM trips
