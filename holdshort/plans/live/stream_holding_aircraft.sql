-- The stored holding table with its episodes continued by the messages.
-- uses: storable_observations
WITH observed AS (
    SELECT icao24, airport_icao, callsign, altitude_m, ts AS since, ts AS until, seq
    FROM storable_observations WHERE is_holding
), members AS (
    SELECT * FROM observed
    UNION ALL
    SELECT icao24, airport_icao, callsign, altitude_m, holding_since, last_seen, NULL
    FROM stored_holding SEMI JOIN observed USING (icao24, airport_icao)
), marked AS (
    SELECT *, coalesce(since - max(until) OVER earlier > INTERVAL 180 SECOND, true) AS opens
    FROM members
    WINDOW earlier AS (
        PARTITION BY icao24, airport_icao ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT icao24, airport_icao, last(callsign ORDER BY until, seq NULLS FIRST) AS callsign,
    last(altitude_m ORDER BY until, seq NULLS FIRST) AS altitude_m, max(since) FILTER (opens) AS holding_since,
    (epoch_us(max(until)) - epoch_us(holding_since)) / 6e7 AS holding_duration_min, max(until) AS last_seen
FROM marked
GROUP BY icao24, airport_icao
UNION ALL
SELECT * FROM stored_holding ANTI JOIN observed USING (icao24, airport_icao)
