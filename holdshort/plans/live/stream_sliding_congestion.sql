-- Counts and score per airport and sliding window.
-- uses: sliding_sightings as sightings, airport_window_metrics
SELECT * FROM airport_window_metrics
