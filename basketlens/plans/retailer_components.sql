-- Connected groups of retailers linked by pair-loyal households.
WITH RECURSIVE {loyalty_tables}, monthly AS (
    SELECT hh_id, count(DISTINCT month(trip_date)) AS n_months
    FROM trips
    WHERE hh_id IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY hh_id
    HAVING count(DISTINCT month(trip_date)) = 12
), edges AS (
    SELECT DISTINCT retailer_1 AS a, retailer_2 AS b
    FROM conc_months
    WHERE hh_id IN (SELECT hh_id FROM two) AND retailer_1 IS NOT NULL AND retailer_2 IS NOT NULL
), links AS (
    SELECT a, b FROM edges UNION SELECT b, a FROM edges
), reach(v, r) AS (
    SELECT a, a FROM links
    UNION
    SELECT reach.v, links.b FROM reach JOIN links ON reach.r = links.a
)
SELECT v AS retailer, min(r) AS component FROM reach GROUP BY v
