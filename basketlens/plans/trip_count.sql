-- Trip rows and non-NULL trip ids.
SELECT count(*) AS n_rows, count(trip_id) AS n_trip_ids FROM trips
