-- The dashboard's counts beside the real movements, per airport and hour.
-- uses: airport_window_metrics, runway_movements
WITH shown AS (
    SELECT airport_icao, date_trunc('hour', window_start) AS hour_start, sum(arrivals)::BIGINT AS arrival_sum,
        sum(departures)::BIGINT AS departure_sum, max(congestion_score) AS peak_score
    FROM airport_window_metrics GROUP BY ALL
), moved AS (
    SELECT airport_icao, date_trunc('hour', ts) AS hour_start, movement,
        (epoch_us(ts) - epoch_us(lag(ts) OVER alike)) / 1e6 AS gap
    FROM runway_movements
    WINDOW alike AS (PARTITION BY airport_icao, hour_start, movement ORDER BY ts)
)
SELECT shown.*, count(*) FILTER (movement = 'landing') AS landings, count(*) FILTER (movement = 'takeoff') AS takeoffs,
    median(gap) FILTER (movement = 'landing') AS median_landing_gap_s
FROM shown LEFT JOIN moved USING (airport_icao, hour_start)
GROUP BY ALL
