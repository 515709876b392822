-- The windows whose band differs from that of the airport's window before.
-- uses: message_metrics
WITH levels AS (
    SELECT *, 1 + (congestion_score >= 30)::INT + (congestion_score >= 50)::INT + (congestion_score >= 70)::INT AS now
    FROM message_metrics
), changes AS (
    SELECT *, lag(now, 1, 1) OVER (PARTITION BY airport_icao ORDER BY window_start) AS earlier FROM levels
)
SELECT airport_icao, window_start, congestion_score, ['green', 'yellow', 'orange', 'red'][earlier] AS previous_band,
    ['green', 'yellow', 'orange', 'red'][now] AS band, if(now > earlier, 'up', 'down') AS direction
FROM changes
WHERE now <> earlier
