-- Private-label share of units per month.
SELECT month, CAST(pl AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS share
FROM (
    SELECT month(t.trip_date) AS month,
           sum(CASE WHEN lower(pr.brand) = 'ctl br' THEN p.quantity END) AS pl,
           sum(p.quantity) AS total
    FROM purchases p
    JOIN trips t ON p.trip_id = t.trip_id
    LEFT JOIN products pr ON p.prod_id = pr.prod_id
    GROUP BY month(t.trip_date)
)
WHERE pl IS NOT NULL
