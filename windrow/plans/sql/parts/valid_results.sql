-- The results of the result log, repeats included.
WITH decoded AS MATERIALIZED ({{decoded_results}})
SELECT * FROM decoded WHERE reason IS NULL
