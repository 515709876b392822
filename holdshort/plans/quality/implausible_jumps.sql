-- The addresses that move further between two reports than an aircraft can.
-- uses: normalize_reports
WITH moves AS (
    SELECT icao24, ts,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(latitude - lag(latitude) OVER track) / 2), 2)
            + cos(radians(lag(latitude) OVER track)) * cos(radians(latitude))
            * pow(sin(radians(longitude - lag(longitude) OVER track) / 2), 2)
        ))) AS km,
        km > 1 + 0.4 * ((epoch_us(ts) - epoch_us(lag(ts) OVER track)) / 1e6) AS jump
    FROM (SELECT DISTINCT * FROM normalize_reports)
    WINDOW track AS (PARTITION BY icao24 ORDER BY ts, seq)
)
SELECT icao24, count(*) AS reports, count(*) FILTER (jump) AS jumps, max(km) FILTER (jump) AS longest_jump_km,
    min(ts) FILTER (jump) AS first_jump_ts
FROM moves
GROUP BY icao24
HAVING jumps > 0
