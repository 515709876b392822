-- The runs of one address and callsign that were airborne at some point.
-- uses: normalize_reports, nearest_airport_worldwide
WITH moves AS (
    SELECT *, coalesce(ts - lag(ts) OVER flight > INTERVAL 30 MINUTE, true) AS opens,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(latitude - lag(latitude) OVER flight) / 2), 2)
            + cos(radians(lag(latitude) OVER flight)) * cos(radians(latitude))
            * pow(sin(radians(longitude - lag(longitude) OVER flight) / 2), 2)
        ))) AS km
    FROM (SELECT DISTINCT * FROM normalize_reports WHERE callsign IS NOT NULL)
    JOIN nearest_airport_worldwide USING (seq)
    WINDOW flight AS (PARTITION BY icao24, callsign ORDER BY ts, seq)
)
SELECT icao24, callsign, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reports,
    first(if(on_ground, airport_icao, NULL) ORDER BY ts, seq) AS origin,
    last(if(on_ground, airport_icao, NULL) ORDER BY ts, seq) AS destination,
    sum(if(opens, 0, km)) AS path_km, max(altitude) AS top_altitude
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icao24, callsign ORDER BY ts, seq) AS leg FROM moves)
GROUP BY icao24, callsign, leg
HAVING bool_or(NOT on_ground)
