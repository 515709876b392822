-- The seed airports that keep the length limits, with the default radius filled in.
SELECT * REPLACE (coalesce(radius_km, 50) AS radius_km)
FROM airports
WHERE length(icao_code) <= 4 AND length(name) <= 120
    AND coalesce(length(city), 0) <= 80 AND coalesce(length(country), 0) <= 60
