-- Households with at least one gap of more than 90 days.
WITH days AS (
    SELECT DISTINCT hh_id, day FROM (
        SELECT hh_id, trip_date AS day FROM trips WHERE hh_id IS NOT NULL
        UNION ALL
        SELECT hh_id, DATE '2003-12-27' FROM trips WHERE hh_id IS NOT NULL
        UNION ALL
        SELECT hh_id, DATE '2004-12-26' FROM trips WHERE hh_id IS NOT NULL
    ) WHERE day IS NOT NULL
), numbered AS (
    SELECT hh_id, day, row_number() OVER (PARTITION BY hh_id ORDER BY day) AS n FROM days
), steps AS (
    SELECT a.hh_id, a.day AS gap_start, b.day AS gap_end, CAST(b.day - a.day AS INTEGER) AS gap_days
    FROM numbered a
    JOIN numbered b ON a.hh_id = b.hh_id AND b.n = a.n + 1
), gaps AS (
    SELECT * FROM steps WHERE gap_days > 90
)
SELECT count(DISTINCT hh_id) AS n_households FROM gaps
