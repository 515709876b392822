-- The holding table that the messages fill.
-- uses: storable_observations
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER visit > INTERVAL 180 SECOND, true) AS opens
    FROM storable_observations
    WHERE is_holding
    WINDOW visit AS (PARTITION BY icao24, airport_icao ORDER BY ts, seq)
)
SELECT icao24, airport_icao, last(callsign ORDER BY ts, seq) AS callsign,
    last(altitude_m ORDER BY ts, seq) AS altitude_m, max(ts) FILTER (opens) AS holding_since,
    (epoch_us(max(ts)) - epoch_us(holding_since)) / 6e7 AS holding_duration_min, max(ts) AS last_seen
FROM marked
GROUP BY icao24, airport_icao
