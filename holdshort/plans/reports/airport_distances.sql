-- The distance from each report to every airport that could be within its radius, or within 80 km.
-- uses: normalize_reports
SELECT r.seq, a.icao_code, a.tracked_ordinal, coalesce(a.radius_km, 50) AS radius_km,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(a.latitude - r.latitude) / 2), 2)
        + cos(radians(r.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - r.longitude) / 2), 2)
    ))) AS km
FROM (SELECT DISTINCT seq, latitude, longitude FROM normalize_reports) r
JOIN (SELECT *, greatest(radius_km, 80) / 111 AS reach FROM airports) a
    ON r.latitude BETWEEN a.latitude - a.reach AND a.latitude + a.reach
WHERE km <= greatest(a.radius_km, 80)
