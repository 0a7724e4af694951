-- Share of its shoppers' spend that each retailer captures, over one row per trip id.
WITH t AS (
    SELECT DISTINCT trip_id, hh_id, retailer, total_spent FROM trips
), per AS (
    SELECT hh_id, retailer, sum(total_spent) AS spend
    FROM t
    WHERE hh_id IS NOT NULL
    GROUP BY hh_id, retailer
), wallet AS (
    SELECT hh_id, sum(spend) AS wallet FROM per GROUP BY hh_id
)
SELECT p.retailer, count(*) AS n_households, sum(p.spend) AS spend, sum(w.wallet) AS wallet,
       CAST(sum(p.spend) AS DOUBLE) / NULLIF(CAST(sum(w.wallet) AS DOUBLE), 0) AS share_of_wallet
FROM per p
JOIN wallet w ON p.hh_id = w.hh_id
WHERE p.retailer IS NOT NULL
GROUP BY p.retailer
