-- Demographic mix of the loyalist cohort against all households.
WITH {loyalty_tables}, monthly AS (
    SELECT hh_id, count(DISTINCT month(trip_date)) AS n_months
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY hh_id
    HAVING count(DISTINCT month(trip_date)) = 12
), population AS (
    SELECT DISTINCT * FROM households
), flagged AS (
    SELECT p.*, CASE WHEN p.hh_id IN (SELECT hh_id FROM cohort) THEN 1 END AS in_cohort
    FROM population p
), long AS (
    SELECT 'hh_race' AS attribute, CAST(hh_race AS VARCHAR) AS value, in_cohort FROM flagged
    UNION ALL
    SELECT 'hh_is_latinx' AS attribute, CAST(hh_is_latinx AS VARCHAR) AS value, in_cohort FROM flagged
    UNION ALL
    SELECT 'hh_size' AS attribute, CAST(hh_size AS VARCHAR) AS value, in_cohort FROM flagged
    UNION ALL
    SELECT 'hh_income' AS attribute, CAST(hh_income AS VARCHAR) AS value, in_cohort FROM flagged
    UNION ALL
    SELECT 'hh_residence_type' AS attribute, CAST(hh_residence_type AS VARCHAR) AS value, in_cohort FROM flagged
    UNION ALL
    SELECT 'hh_state' AS attribute, CAST(hh_state AS VARCHAR) AS value, in_cohort FROM flagged
), counts AS (
    SELECT attribute, value, count(in_cohort) AS nc, count(*) AS np FROM long GROUP BY attribute, value
), attribute_totals AS (
    SELECT attribute, sum(nc) AS tc, sum(np) AS tp FROM counts GROUP BY attribute
), shares AS (
    SELECT c.attribute, c.value,
           CAST(c.nc AS DOUBLE) / NULLIF(CAST(t.tc AS DOUBLE), 0) AS cohort_share,
           CAST(c.np AS DOUBLE) / NULLIF(CAST(t.tp AS DOUBLE), 0) AS population_share
    FROM counts c JOIN attribute_totals t ON c.attribute = t.attribute
)
SELECT attribute, value, cohort_share, population_share,
       cohort_share / NULLIF(population_share, 0) AS lift
FROM shares
