-- Trip rows with each data problem.
SELECT 'missing_household' AS issue, count(*) FILTER (WHERE hh_id IS NULL) AS n_rows FROM trips
UNION ALL SELECT 'missing_date', count(*) FILTER (WHERE trip_date IS NULL) FROM trips
UNION ALL SELECT 'outside_window',
    count(*) FILTER (WHERE trip_date < DATE '2003-12-27' OR trip_date > DATE '2004-12-26') FROM trips
UNION ALL SELECT 'unknown_household',
    count(*) FILTER (WHERE hh_id IS NOT NULL AND hh_id NOT IN (SELECT hh_id FROM households WHERE hh_id IS NOT NULL)) FROM trips
UNION ALL SELECT 'unknown_store', count(*) FILTER (WHERE store_code IS NULL OR store_code = 0) FROM trips
UNION ALL SELECT 'missing_total', count(*) FILTER (WHERE total_spent IS NULL) FROM trips
UNION ALL SELECT 'negative_total', count(*) FILTER (WHERE total_spent < 0) FROM trips
UNION ALL SELECT 'repeated_trip', count(*) - count(DISTINCT trip_id) FROM trips
