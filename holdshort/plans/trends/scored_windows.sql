-- The stored windows with a usable score.
SELECT * FROM stored_metrics WHERE isfinite(congestion_score)
