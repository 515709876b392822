-- The earliest arrival at each airport over chains of legs from the most congested window.
-- uses: airport_window_metrics, flight_legs
WITH RECURSIVE reached AS (
    (
        SELECT airport_icao, window_start AS ts FROM airport_window_metrics
        ORDER BY congestion_score DESC, window_start, airport_icao LIMIT 1
    )
    UNION
    SELECT destination, end_ts FROM reached JOIN flight_legs ON origin = airport_icao AND start_ts >= ts
    WHERE destination IS NOT NULL
)
SELECT airport_icao, min(ts) AS reached_at, (epoch_us(min(ts)) - epoch_us(min(min(ts)) OVER ())) / 6e7 AS minutes_after
FROM reached
GROUP BY airport_icao
