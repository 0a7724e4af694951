-- Units sold before, during and after runs of deal days, joined by date range.
WITH {purchase_lines}, sold AS (
    SELECT prod_id, department, retailer, trip_date AS day, quantity, coalesce(deal_flag, 0) <> 0 AS deal
    FROM facts WHERE retailer IS NOT NULL AND department IS NOT NULL AND quantity > 0
), deal_days AS (
    SELECT DISTINCT prod_id, department, retailer, day FROM sold WHERE deal
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY prod_id, retailer ORDER BY day) AS spell
    FROM (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY prod_id, retailer ORDER BY day) <= 7 THEN 0 ELSE 1 END AS opens FROM deal_days)
), spells AS (
    SELECT prod_id, department, retailer, spell, min(day) AS first, max(day) AS last FROM numbered GROUP BY ALL
    HAVING min(day) - 28 >= DATE '2003-12-27' AND max(day) + 28 <= DATE '2004-12-26'
), per_spell AS (
    SELECT p.department, p.last - p.first + 1 AS days,
           coalesce(sum(quantity) FILTER (day < p.first), 0) AS before, sum(quantity) FILTER (day BETWEEN p.first AND p.last) AS during,
           coalesce(sum(quantity) FILTER (day > p.last), 0) AS after
    FROM spells p JOIN sold s ON s.prod_id = p.prod_id AND s.retailer = p.retailer AND s.day BETWEEN p.first - 28 AND p.last + 28
    GROUP BY p.prod_id, p.department, p.retailer, p.spell, p.first, p.last
)
SELECT department, count(*) AS n_spells, sum(days) AS n_days, sum(before) AS units_before, sum(during) AS units_during,
       sum(after) AS units_after, sum(after) / nullif(sum(before), 0) AS after_ratio
FROM per_spell GROUP BY department
