-- Shopping households with no household record.
SELECT hh_id, count(*) AS n_trips, min(trip_date) AS first_date, max(trip_date) AS last_date
FROM trips t
WHERE hh_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM households h WHERE h.hh_id = t.hh_id)
GROUP BY hh_id
