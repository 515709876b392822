-- Low observations that a climb follows at once, and another low or ground one within half an hour.
-- uses: terminal_observations
WITH kinds AS (
    SELECT *, CASE
        WHEN on_ground THEN 'ground' WHEN is_arrival AND altitude_m <> 0 THEN 'low'
        WHEN is_outbound AND altitude_m >= 500 THEN 'climbing'
    END AS kind
    FROM terminal_observations
    WHERE callsign IS NOT NULL AND kind IS NOT NULL
)
SELECT seq, ts, icao24, callsign, airport_icao, altitude_m, distance_km,
    min(ts) FILTER (kind <> 'climbing') OVER (flight ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS retried_at,
    (epoch_us(retried_at) - epoch_us(ts)) / 6e7 AS lost_minutes
FROM kinds
WINDOW flight AS (PARTITION BY icao24, callsign, airport_icao ORDER BY ts, seq)
QUALIFY kind = 'low' AND lead(kind) OVER flight = 'climbing' AND lead(ts) OVER flight - ts <= INTERVAL 180 SECOND
    AND lost_minutes <= 30
