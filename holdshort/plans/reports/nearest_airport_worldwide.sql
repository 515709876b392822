-- For each report, the nearest of the airports whose own radius covers it.
-- uses: normalize_reports, airport_distances
SELECT seq, first(icao_code ORDER BY km, icao_code) AS airport_icao,
    printf('%.2f', min(km))::DOUBLE AS distance_km, count(icao_code) AS covering
FROM (SELECT DISTINCT seq FROM normalize_reports)
LEFT JOIN (SELECT * FROM airport_distances WHERE km <= radius_km) USING (seq)
GROUP BY seq
