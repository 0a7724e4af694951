-- Histogram of household-month grocery spend on 20 shared bins.
WITH g AS (
    SELECT hh_id, CASE WHEN hh_income <= 10 THEN 1 WHEN hh_income <= 20 THEN 2 WHEN hh_income > 20 THEN 3 END AS income_group FROM households
), hm AS (
    SELECT t.hh_id, month(t.trip_date) AS month, g.income_group, sum(p.price_paid) AS spend
    FROM purchases p
    JOIN trips t ON p.trip_id = t.trip_id
    JOIN g ON t.hh_id = g.hh_id
    JOIN products pr ON p.prod_id = pr.prod_id
    WHERE pr.department ILIKE '%GROCERY%'
    GROUP BY t.hh_id, month(t.trip_date), g.income_group
), by_income AS (
    SELECT month, income_group, avg(spend) AS avg_spend FROM hm GROUP BY month, income_group
), v AS (
    SELECT income_group, spend FROM hm WHERE spend IS NOT NULL
), b AS (
    SELECT min(spend) AS lo, max(spend) AS hi FROM v
), binned AS (
    SELECT v.income_group, b.lo, b.hi,
           CASE WHEN b.hi = b.lo THEN 1
                ELSE least(CAST((v.spend - b.lo) * 100 AS BIGINT) * 20 // CAST((b.hi - b.lo) * 100 AS BIGINT) + 1, 20)
           END AS bin
    FROM v, b
)
SELECT income_group, bin,
       CAST(lo AS DOUBLE) + (bin - 1) * CAST(hi - lo AS DOUBLE) / 20 AS bin_low,
       CAST(lo AS DOUBLE) + bin * CAST(hi - lo AS DOUBLE) / 20 AS bin_high,
       count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY income_group) AS density
FROM binned
GROUP BY income_group, bin, lo, hi
