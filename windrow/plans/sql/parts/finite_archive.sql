-- The archived events, with NaN and infinite values as 0.
SELECT * REPLACE (if(isfinite(value), value, 0) AS value) FROM ({{archive}})
