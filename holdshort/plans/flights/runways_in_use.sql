-- The runway number that most flights used, per airport and hour.
-- uses: terminal_observations
WITH votes AS (
    SELECT airport_icao, date_trunc('hour', ts) AS hour_start,
        coalesce(nullif((floor(heading / 10 + 0.5)::INT % 36 + 36) % 36, 0), 36) AS voted
    FROM terminal_observations
    WHERE (is_inbound OR is_outbound) AND NOT on_ground AND heading <> 0 AND distance_km < 5
    QUALIFY row_number() OVER (PARTITION BY icao24, callsign, airport_icao, hour_start ORDER BY distance_km, seq) = 1
), winners AS (
    SELECT airport_icao, hour_start, runway::INT AS runway, count(*) AS flights,
        count(*) FILTER (abs(voted - runway) NOT BETWEEN 3 AND 33) AS support,
        support / flights AS share, support >= 3 AND share > 0.5 AS settled
    FROM votes, generate_series(1, 36) numbers(runway)
    GROUP BY airport_icao, hour_start, numbers.runway
    QUALIFY row_number() OVER (
        PARTITION BY airport_icao, hour_start ORDER BY support DESC, count(*) FILTER (voted = runway) DESC, runway
    ) = 1
)
SELECT w.* EXCLUDE (support), coalesce(w.settled AND abs(w.runway - CASE
    WHEN one.settled THEN one.runway WHEN NOT one.settled AND two.settled THEN two.runway
END) BETWEEN 3 AND 33, false) AS changed
FROM winners w
LEFT JOIN winners one ON one.airport_icao = w.airport_icao AND one.hour_start = w.hour_start - INTERVAL 1 HOUR
LEFT JOIN winners two ON two.airport_icao = w.airport_icao AND two.hour_start = w.hour_start - INTERVAL 2 HOUR
