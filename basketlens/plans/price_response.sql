-- Each purchase of a product against the household's last one before, found by a join of all pairs.
WITH {purchase_lines}, bought AS (
    SELECT hh_id, prod_id, department, trip_date, sum(quantity) AS units, sum(price_paid) AS paid
    FROM facts WHERE quantity > 0 AND price_paid > 0 AND department IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT b.department, b.units, b.paid, a.units AS old_units, a.paid AS old_paid, b.trip_date - a.trip_date AS days
    FROM bought a JOIN bought b ON a.hh_id = b.hh_id AND a.prod_id = b.prod_id AND a.trip_date < b.trip_date
    QUALIFY row_number() OVER (PARTITION BY b.hh_id, b.prod_id, b.trip_date ORDER BY a.trip_date DESC) = 1
)
SELECT department, CASE sign(paid * old_units - old_paid * units) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'same' END AS price_change,
       count(*) AS n_purchases, sum(units) AS units, sum(old_units) AS previous_units, sum(units) / sum(old_units) AS units_ratio,
       avg(days) AS mean_days
FROM pairs GROUP BY ALL
