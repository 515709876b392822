-- Every holding episode.
-- uses: holding_reports
SELECT icao24, airport_icao, holding_since, max(ts) AS last_seen,
    (epoch_us(max(ts)) - epoch_us(holding_since)) / 6e7 AS holding_duration_min, count(*) AS reports,
    last(callsign ORDER BY ts, seq) AS callsign, last(altitude_m ORDER BY ts, seq) AS altitude_m
FROM holding_reports
GROUP BY icao24, airport_icao, holding_since
