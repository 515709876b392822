-- Each flight at every 15-second tick that it reported at, or that lies in a short gap without a jump.
-- uses: normalize_reports
WITH fixes AS (
    SELECT icao24, callsign, epoch_us(ts) AS t, latitude, longitude, nullif(altitude, 0) AS altitude, on_ground
    FROM normalize_reports
    WHERE callsign IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24, callsign, ts ORDER BY seq DESC) = 1
), gaps AS (
    SELECT fixes AS a, lead(fixes) OVER (PARTITION BY icao24, callsign ORDER BY t) AS b FROM fixes
), ticks AS (
    SELECT a, b, 15000000 * unnest(generate_series(a.t // 15000000, b.t // 15000000)) AS t
    FROM gaps
    WHERE b.t - a.t <= 180e6 AND 1 + 0.4 * ((b.t - a.t) / 1e6) >= 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )))
), filled AS (
    SELECT *, (t - a.t) / (b.t - a.t) AS share, b.longitude - a.longitude AS east,
        a.longitude + share * if(abs(east) > 180, east - sign(east) * 360.0, east) AS unwrapped
    FROM ticks
    WHERE t > a.t AND t < b.t
)
SELECT icao24, callsign, make_timestamptz(t) AS ts, latitude, longitude, altitude, on_ground, false AS filled
FROM fixes
WHERE t % 15000000 = 0
UNION ALL
SELECT a.icao24, a.callsign, make_timestamptz(t), a.latitude + share * (b.latitude - a.latitude),
    if(abs(unwrapped) > 180, unwrapped - sign(unwrapped) * 360.0, unwrapped),
    a.altitude + share * (b.altitude - a.altitude), a.on_ground, true
FROM filled
