-- The sixty minutes with the greatest sum of scores per airport and day.
-- uses: scored_windows
SELECT a.airport_icao, a.window_start::DATE AS day, a.window_start AS peak_start, sum(b.congestion_score) AS score_sum,
    count(*) AS windows, sum(coalesce(b.holding_count, 0))::BIGINT AS holding_sum
FROM scored_windows a
JOIN scored_windows b ON b.airport_icao = a.airport_icao
    AND b.window_start >= a.window_start AND b.window_start < a.window_start + INTERVAL 60 MINUTE
GROUP BY a.airport_icao, a.window_start
QUALIFY row_number() OVER (PARTITION BY a.airport_icao, day ORDER BY score_sum DESC, peak_start) = 1
