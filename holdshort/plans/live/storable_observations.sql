-- The observations that keep the length limits of the per-aircraft tables.
-- uses: stream_enrich_messages
SELECT * FROM stream_enrich_messages WHERE length(icao24) <= 10 AND coalesce(length(callsign), 0) <= 20
