spend AS (
    SELECT hh_id, month(trip_date) AS month, retailer, sum(total_spent) AS spend
    FROM trips
    GROUP BY hh_id, month(trip_date), retailer
), totals AS (
    SELECT hh_id, month, sum(spend) AS month_total
    FROM spend
    WHERE hh_id IS NOT NULL AND month IS NOT NULL
    GROUP BY hh_id, month
), rs AS (
    SELECT s.hh_id, s.month, s.retailer, s.spend, t.month_total
    FROM spend s
    LEFT JOIN totals t ON s.hh_id = t.hh_id AND s.month = t.month
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hh_id, month
                                 ORDER BY spend DESC NULLS LAST, retailer ASC NULLS LAST) AS rank
    FROM rs
), pairs AS (
    SELECT a.hh_id, a.month, a.retailer AS retailer_1, b.retailer AS retailer_2,
           a.spend AS spend_1, b.spend AS spend_2, a.month_total
    FROM ranked a
    LEFT JOIN ranked b
      ON b.rank = 2 AND a.hh_id IS NOT DISTINCT FROM b.hh_id AND a.month IS NOT DISTINCT FROM b.month
    WHERE a.rank = 1
), conc_months AS (
    SELECT * FROM pairs
    WHERE month_total IS NOT NULL
      AND spend_1 + coalesce(spend_2, 0) > 0.8 * CAST(month_total AS DECIMAL(18, 2))
), conc_spend AS (
    SELECT r.hh_id, r.month, r.retailer, r.spend, r.month_total
    FROM ranked r
    JOIN conc_months c ON r.hh_id = c.hh_id AND r.month = c.month
    WHERE r.rank <= 2
), two AS (
    SELECT hh_id FROM conc_months GROUP BY hh_id HAVING count(DISTINCT month) = 12
), same_pair AS (
    SELECT t.hh_id
    FROM two t JOIN conc_spend c ON t.hh_id = c.hh_id
    GROUP BY t.hh_id
    HAVING count(DISTINCT c.retailer) = 2
), single AS (
    SELECT hh_id, retailer
    FROM rs
    WHERE month_total IS NOT NULL AND spend > 0.8 * CAST(month_total AS DECIMAL(18, 2))
    GROUP BY hh_id, retailer
    HAVING count(*) = 12
), cohort AS (
    SELECT hh_id FROM single
    UNION
    SELECT hh_id FROM two
), detail AS (
    SELECT c.hh_id, s.month, s.retailer, s.spend, s.month_total
    FROM cohort c
    LEFT JOIN conc_spend s ON c.hh_id = s.hh_id
)
