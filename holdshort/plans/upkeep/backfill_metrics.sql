-- Five-minute metrics within 30 km, with their day.
-- uses: trend_sightings as sightings, airport_window_metrics
SELECT *, window_start::DATE AS day FROM airport_window_metrics
