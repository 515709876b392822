-- The landings that a takeoff from the same airport directly follows.
-- uses: runway_movements
SELECT seq AS landing_seq, icao24, airport_icao, ts AS landed_at, lead(ts) OVER aircraft AS took_off_at,
    (epoch_us(took_off_at) - epoch_us(ts)) / 6e7 AS ground_minutes, operatoricao AS operator
FROM runway_movements LEFT JOIN aircraft_metadata USING (icao24)
WINDOW aircraft AS (PARTITION BY icao24 ORDER BY ts, seq)
QUALIFY movement = 'landing' AND lead(movement) OVER aircraft = 'takeoff'
    AND lead(airport_icao) OVER aircraft = airport_icao
