-- The inbound table that the messages fill.
-- uses: storable_observations
SELECT icao24, airport_icao, callsign, latitude, longitude, altitude_m, velocity_ms, heading, on_ground,
    distance_km, ts AS last_seen
FROM storable_observations
WHERE is_inbound
QUALIFY row_number() OVER (PARTITION BY icao24, airport_icao ORDER BY ts DESC, seq DESC) = 1
