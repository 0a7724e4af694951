-- Each household once: who it is, how it shops and which groups it belongs to.
WITH {loyalty_tables}, {purchase_lines}, per_retailer AS (
    SELECT hh_id, retailer, sum(coalesce(total_spent, 0)) AS paid FROM clean WHERE retailer IS NOT NULL GROUP BY ALL
), main AS (
    SELECT * FROM per_retailer QUALIFY row_number() OVER (PARTITION BY hh_id ORDER BY paid DESC, retailer) = 1
), visits AS (
    SELECT hh_id, count(*) AS n_trips, count(DISTINCT trip_date) AS n_days, min(trip_date) AS first_day, max(trip_date) AS last_day,
           sum(coalesce(total_spent, 0)) AS spend
    FROM clean GROUP BY hh_id
), bought AS (
    SELECT hh_id, count(*) AS n_lines, sum(coalesce(price_paid, 0)) AS line_spend,
           coalesce(sum(price_paid) FILTER (private_label), 0) AS private_label_spend, count(*) FILTER (coupon_value <> 0) AS n_coupon_lines
    FROM facts GROUP BY hh_id
), ids AS (SELECT hh_id FROM people UNION SELECT hh_id FROM clean
), padded AS (
    SELECT hh_id, unnest([trip_date, DATE '2003-12-27', DATE '2004-12-26']) AS day FROM trips WHERE hh_id IS NOT NULL
), steps AS (
    SELECT hh_id, lead(day) OVER (PARTITION BY hh_id ORDER BY day) - day AS days FROM padded WHERE day IS NOT NULL
)
SELECT i.hh_id, hh_race, hh_is_latinx, hh_zip_code, hh_state, hh_income, hh_size, hh_residence_type, income_group,
       coalesce(n_trips, 0), coalesce(n_days, 0), first_day, last_day, coalesce(v.spend, 0), m.retailer,
       CASE WHEN v.spend > 0 THEN m.paid::DOUBLE / v.spend::DOUBLE END,
       coalesce(n_lines, 0), coalesce(line_spend, 0), coalesce(private_label_spend, 0), coalesce(n_coupon_lines, 0),
       i.hh_id IN (SELECT hh_id FROM trips WHERE hh_id IS NOT NULL GROUP BY hh_id HAVING count(DISTINCT month(trip_date)) = 12),
       i.hh_id IN (SELECT hh_id FROM single WHERE hh_id IS NOT NULL), i.hh_id IN (SELECT hh_id FROM cohort WHERE hh_id IS NOT NULL),
       i.hh_id IN (SELECT hh_id FROM steps WHERE days > 90)
FROM ids i LEFT JOIN people p ON p.hh_id = i.hh_id LEFT JOIN visits v ON v.hh_id = i.hh_id
LEFT JOIN main m ON m.hh_id = i.hh_id LEFT JOIN bought b ON b.hh_id = i.hh_id
