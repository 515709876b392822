-- Reports on the globe, with tidy identifiers and defaults for missing values.
-- uses: flat_reports
SELECT seq, ts,
    lower(regexp_replace(coalesce(nullif(id, ''), 'unknown'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS icao24,
    nullif(regexp_replace(callsign, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS callsign,
    latitude, longitude,
    CASE
        WHEN isfinite(barometric_altitude) AND barometric_altitude <> 0 THEN barometric_altitude
        WHEN isfinite(geometric_altitude) AND geometric_altitude <> 0 THEN geometric_altitude
        ELSE 0
    END AS altitude,
    if(isfinite(velocity), velocity, 0) AS velocity,
    if(isfinite(heading), heading, 0) AS heading,
    coalesce(on_ground, false) AS on_ground,
    if(isfinite(vertical_rate), vertical_rate, 0) AS vert_rate
FROM flat_reports
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
