-- The holding board.
-- uses: message_holding
SELECT row_number() OVER (ORDER BY holding_duration_min DESC, icao24, airport_icao) AS row_no,
    name AS airport, callsign, typecode AS type, operatoricao AS operator, icao24,
    round_even(altitude_m, 0) AS altitude_m, round(holding_duration_min::DECIMAL(18, 9), 1)::DOUBLE AS holding_min,
    CASE WHEN holding_min >= 10 THEN 'red' WHEN holding_min >= 5 THEN 'orange' ELSE 'yellow' END AS band
FROM message_holding
JOIN airports ON icao_code = airport_icao
LEFT JOIN aircraft_metadata USING (icao24)
WHERE (SELECT max(ts) FROM state_vectors) - last_seen < INTERVAL 2 MINUTE AND holding_duration_min >= 1
