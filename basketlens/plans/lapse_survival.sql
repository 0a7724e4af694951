-- Product-limit estimate of households still shopping, per income group.
WITH {purchase_lines}, visits AS (SELECT DISTINCT hh_id, trip_date AS day FROM clean
), gaps AS (
    SELECT a.hh_id, a.day FROM visits a
    WHERE DATE '2004-12-26' - a.day > 90
      AND NOT EXISTS (SELECT 1 FROM visits b WHERE b.hh_id = a.hh_id AND b.day > a.day AND b.day - a.day <= 90)
), watched AS (
    SELECT v.hh_id, min(income_group) AS income_group, min(g.day) IS NOT NULL AS lapsed,
           coalesce(min(g.day), DATE '2004-09-26') - min(v.day) AS days
    FROM visits v LEFT JOIN gaps g ON g.hh_id = v.hh_id LEFT JOIN people p ON p.hh_id = v.hh_id
    GROUP BY v.hh_id HAVING min(v.day) <= DATE '2004-09-26'
), steps AS (
    SELECT DISTINCT income_group, days AS day FROM watched WHERE lapsed UNION SELECT DISTINCT income_group, 0 FROM watched
), counted AS (
    SELECT s.income_group, s.day, count(*) FILTER (w.days >= s.day) AS n_at_risk, count(*) FILTER (w.days = s.day AND lapsed) AS n_lapsed
    FROM steps s JOIN watched w ON w.income_group IS NOT DISTINCT FROM s.income_group GROUP BY s.income_group, s.day
)
SELECT a.income_group, a.day, a.n_at_risk, a.n_lapsed, product(1 - b.n_lapsed / b.n_at_risk) AS surviving
FROM counted a JOIN counted b ON a.income_group IS NOT DISTINCT FROM b.income_group AND b.day <= a.day GROUP BY ALL
