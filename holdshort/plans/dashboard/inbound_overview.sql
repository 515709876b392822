-- The inbound board.
-- uses: message_inbound
SELECT row_number() OVER (ORDER BY name COLLATE en, i.distance_km, icao24, airport_icao) AS row_no,
    name AS airport, callsign, typecode AS type, operatoricao AS operator, icao24,
    round_even(altitude_m, 0) AS altitude_m, round_even(velocity_ms, 0) AS velocity_ms,
    round(i.distance_km::DECIMAL(18, 9), 1)::DOUBLE AS distance_km, on_ground
FROM message_inbound i
JOIN airports ON icao_code = airport_icao
LEFT JOIN aircraft_metadata USING (icao24)
WHERE (SELECT max(ts) FROM state_vectors) - last_seen < INTERVAL 2 MINUTE
