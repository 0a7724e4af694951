-- Purchase lines whose trip is missing.
SELECT p.*
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = p.trip_id)
