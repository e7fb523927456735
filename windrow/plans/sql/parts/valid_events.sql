-- The events of the event log.
WITH decoded AS MATERIALIZED ({{decoded_events}})
SELECT * FROM decoded WHERE reason IS NULL
