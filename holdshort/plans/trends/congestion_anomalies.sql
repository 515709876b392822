-- The windows more than three median absolute deviations above the median of their hour of day.
-- uses: scored_windows
SELECT airport_icao, window_start, congestion_score, usual_score,
    median(abs(congestion_score - usual_score)) OVER (PARTITION BY airport_icao, hour(window_start)) AS spread,
    (congestion_score - usual_score) / greatest(spread, 1) AS excess
FROM (
    SELECT *, median(congestion_score) OVER (PARTITION BY airport_icao, hour(window_start)) AS usual_score
    FROM scored_windows
)
QUALIFY excess > 3
