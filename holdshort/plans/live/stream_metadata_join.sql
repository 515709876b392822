-- The inbound observations with what the register knows of their aircraft.
-- uses: stream_enrich_messages
SELECT seq, ts, o.icao24, callsign, airport_icao, distance_km, m.icao24 IS NOT NULL AS known, typecode AS type,
    operatoricao AS operator, built
FROM stream_enrich_messages o
LEFT JOIN aircraft_metadata m ON m.icao24 = o.icao24
WHERE is_inbound
