-- Airborne observations with another flight within 15 seconds, 300 m of height and 5 km.
-- uses: enrich_reports
WITH flying AS (
    SELECT DISTINCT * FROM enrich_reports WHERE NOT on_ground AND callsign IS NOT NULL AND altitude_m <> 0
), pairs AS (
    SELECT a.seq, a.ts, a.icao24, a.airport_icao, b.seq AS b_seq, b.icao24 AS b_icao24,
        round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))))::BIGINT AS gap
    FROM flying a
    JOIN flying b ON epoch_us(b.ts) BETWEEN epoch_us(a.ts) - 15000000 AND epoch_us(a.ts) + 15000000
    WHERE a.icao24 <> b.icao24 AND a.callsign <> b.callsign
        AND abs(round(10 * a.altitude_m) - round(10 * b.altitude_m)) < 3000 AND gap < 5000
)
SELECT seq, ts, icao24, airport_icao, count(DISTINCT b_icao24) AS neighbours,
    first(b_seq ORDER BY gap, b_seq) AS other_seq, first(b_icao24 ORDER BY gap, b_seq) AS other_icao24,
    min(gap) AS gap_m
FROM pairs
GROUP BY ALL
