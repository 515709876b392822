-- The connected patches of cells with at least an airport's mean number of holding observations.
-- uses: holding_reports
WITH RECURSIVE placed AS (
    SELECT *, floor(latitude * 64)::INT AS lat, floor(longitude * 64)::INT AS lon FROM holding_reports
), dense AS (
    SELECT airport_icao, lat, lon FROM placed
    GROUP BY airport_icao, lat, lon
    QUALIFY count(*) >= avg(count(*)) OVER (PARTITION BY airport_icao)
), connected AS (
    SELECT *, [lat, lon] AS other FROM dense
    UNION
    SELECT d.*, other
    FROM connected c
    JOIN dense d ON d.airport_icao = c.airport_icao AND abs(d.lat - c.lat) <= 1 AND abs(d.lon - c.lon) <= 1
)
SELECT airport_icao, area[1] AS cell_lat, area[2] AS cell_lon, count(DISTINCT [lat, lon]) AS cells, count(*) AS reports,
    count(DISTINCT icao24) AS aircraft, min(altitude_m) AS lowest_m, max(altitude_m) AS highest_m
FROM placed
JOIN (SELECT airport_icao, lat, lon, min(other) AS area FROM connected GROUP BY ALL) USING (airport_icao, lat, lon)
GROUP BY airport_icao, area
