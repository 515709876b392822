-- The correlation of hourly scores for airports within 1000 km that share three hours or more.
-- uses: scored_windows
WITH hourly AS (
    SELECT airport_icao, latitude, longitude, date_trunc('hour', window_start) AS hour, avg(congestion_score) AS score
    FROM scored_windows JOIN airports ON icao_code = airport_icao
    GROUP BY ALL
)
SELECT a.airport_icao AS airport_a, b.airport_icao AS airport_b, count(*) AS hours,
    CASE WHEN count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1 THEN corr(a.score, b.score) END AS correlation
FROM hourly a JOIN hourly b ON a.hour = b.hour AND a.airport_icao < b.airport_icao
WHERE 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
))) <= 1000
GROUP BY airport_a, airport_b
HAVING count(*) >= 3
