-- Traffic per hour and quarter-degree cell.
-- uses: normalize_reports
SELECT date_trunc('hour', ts) AS hour_start,
    floor(latitude * 4)::INT AS cell_lat, floor(longitude * 4)::INT AS cell_lon,
    count(DISTINCT seq) AS reports, count(DISTINCT icao24) AS aircraft,
    count(DISTINCT icao24) FILTER (on_ground OR altitude < 1500) AS low_aircraft,
    max(altitude) FILTER (NOT on_ground) AS top_altitude
FROM normalize_reports
GROUP BY ALL
