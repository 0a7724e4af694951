-- Mean units per household and month over households with lines.
SELECT month, avg(units) AS avg_items
FROM (
    SELECT t.hh_id, month(t.trip_date) AS month, sum(p.quantity) AS units
    FROM purchases p
    LEFT JOIN trips t ON p.trip_id = t.trip_id
    GROUP BY t.hh_id, month(t.trip_date)
)
GROUP BY month
