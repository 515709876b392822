-- The runs of windows with a score of 30 or more that start a minute after one another.
-- uses: scored_windows
WITH marked AS (
    SELECT *, window_start - lag(window_start) OVER (PARTITION BY airport_icao ORDER BY window_start) AS step
    FROM scored_windows WHERE congestion_score >= 30
), numbered AS (
    SELECT *,
        count(*) FILTER (step <> INTERVAL 1 MINUTE) OVER (PARTITION BY airport_icao ORDER BY window_start) AS spell
    FROM marked
)
SELECT airport_icao, min(window_start) AS spell_start, max(window_start) AS last_start, count(*) AS windows,
    avg(congestion_score) AS mean_score, max(congestion_score) AS peak_score,
    first(window_start ORDER BY congestion_score DESC, window_start) AS peak_at
FROM numbered
GROUP BY airport_icao, spell
