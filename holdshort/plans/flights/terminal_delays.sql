-- The approach before each landing and the taxi-out before each takeoff, against the airport's fastest fifth.
-- uses: terminal_observations
WITH flights AS (
    SELECT *, on_ground <> lag(on_ground) OVER flight AND ts - lag(ts) OVER flight <= INTERVAL 3 MINUTE AS moves
    FROM terminal_observations
    WHERE callsign IS NOT NULL
    WINDOW flight AS (PARTITION BY icao24, callsign, airport_icao ORDER BY ts, seq)
), leading_up AS (
    SELECT *, min(if(moves, {ts: ts, seq: seq, lands: on_ground}, NULL)) OVER (
        PARTITION BY icao24, callsign, airport_icao ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS ending
    FROM flights
), paused AS (
    SELECT *, coalesce(lead(ts) OVER (phase ORDER BY ts, seq), ending.ts) - ts > INTERVAL 10 MINUTE AS pauses
    FROM leading_up
    WHERE on_ground <> ending.lands AND (NOT on_ground OR velocity_ms >= 1)
    WINDOW phase AS (PARTITION BY icao24, callsign, airport_icao, on_ground, ending.ts)
), unbroken AS (
    SELECT * FROM paused
    QUALIFY NOT bool_or(pauses) OVER (
        PARTITION BY icao24, callsign, airport_icao, on_ground, ending.ts ORDER BY ts DESC, seq DESC
    )
), phases AS (
    SELECT airport_icao, if(on_ground, 'taxi_out', 'approach') AS phase, icao24, callsign, min(ts) AS started_at,
        ending.ts AS ended_at, (epoch_us(ending.ts) - epoch_us(min(ts))) / 6e7 AS minutes,
        CASE
            WHEN on_ground AND first(velocity_ms ORDER BY ts, seq) >= 20 THEN 'first_seen_on_runway'
            WHEN NOT on_ground AND first(distance_km ORDER BY ts, seq) < 40 THEN 'first_seen_close'
        END AS untimed
    FROM unbroken
    GROUP BY airport_icao, on_ground, icao24, callsign, ending.ts
)
SELECT phases.* EXCLUDE (untimed), sorted[(len(sorted) + 4) // 5] AS unimpeded_minutes,
    if(untimed IS NULL, greatest(phases.minutes - unimpeded_minutes, 0), NULL) AS delay_minutes, untimed
FROM phases
LEFT JOIN (
    SELECT airport_icao, phase, list_sort(list(phases.minutes)) AS sorted FROM phases WHERE untimed IS NULL GROUP BY ALL
) USING (airport_icao, phase)
