-- Distinct households.
SELECT count(DISTINCT hh_id) AS n_households FROM households
