-- One row per household id.
SELECT DISTINCT * FROM households
