-- Mean trips per household and month, rounded half up to 2 places.
WITH per AS (
    SELECT hh_id, month(trip_date) AS month, count(trip_id) AS n
    FROM trips
    GROUP BY hh_id, month(trip_date)
), cells AS (
    SELECT month, CAST(sum(n) AS DECIMAL(38, 0)) AS s, count(*) AS g FROM per GROUP BY month
)
SELECT month, CAST(floor(s * 100 / g + 0.5) AS DOUBLE) / 100 AS avg_trips
FROM cells
