-- Reports within 80 km of a tracked airport, with their flags and the unrounded distance to the nearest.
-- uses: normalize_reports, airport_distances
SELECT seq, ts, icao24, callsign, icao_code AS airport_icao, printf('%.2f', km)::DOUBLE AS distance_km,
    latitude, longitude,
    printf('%.1f', altitude)::DOUBLE AS altitude_m,
    printf('%.1f', velocity)::DOUBLE AS velocity_ms,
    printf('%.1f', heading)::DOUBLE AS heading,
    on_ground, vert_rate,
    on_ground OR (altitude < 5000 AND vert_rate < -1) AS is_inbound,
    NOT on_ground AND altitude < 5000 AND vert_rate > 1 AS is_outbound,
    is_inbound AND (on_ground OR altitude < 500) AS is_arrival,
    is_outbound AND altitude < 2000 AS is_departure,
    NOT on_ground AND altitude BETWEEN 1000 AND 4000 AND abs(vert_rate) < 2 AND distance_km < 35 AS is_holding,
    (on_ground OR altitude < 1500)::INT AS runway_load,
    km
FROM normalize_reports
JOIN (
    SELECT seq, icao_code, km FROM airport_distances WHERE tracked_ordinal IS NOT NULL AND km <= 80
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY km, tracked_ordinal, icao_code) = 1
) USING (seq)
